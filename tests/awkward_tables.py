"""Small source tables with many edge cases and skewed keys.

All data here, including the corrupted text, is synthetic.
"""

import csv
import datetime as dt
import io
import random
from decimal import Decimal

from airledger.layouts import EARLY_FIELDS, LEGACY_WIDTHS, SPOT_FIELDS, type_of
from tests.support import numbered

NULL_MARKERS = [None, "", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"]
EDGE_CASE_TEXT = [
    " ",
    "Na",
    " NA",
    "#1",
    "it's",
    "'",
    "^",
    "a^b",
    "caf�'s",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "😀" * 60,
    "ｚ",
    "x" * 300,
    " padded ",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "return\r", "\n"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "+5",
    ".5",
    "5.",
    "1,2,3.4",
    "-12.5",
    "0.000005",
    "-0.000005",
    "0.0000049",
    "9999999999.99999",
    "9999999999.999995",
    "1" * 50,
    "1e3",
    "12F",
    " 5",
    "$5",
    "1..2",
    ".",
    "-",
    ",",
    "٣",
]
EDGE_CASE_DATES = [
    "09/04/17",
    "2017-09-04",
    "2017-9-4",
    "2/29/2016",
    "2/29/2017",
    "31/12/2017",
    "1/1/1899",
    "1/1/1900",
    "1/1/2100",
    "0/1/2017",
    "9/4/017",
    " 9/4/2017",
    "9/4/2017 ",
    "43021",
    "2017-02-30",
]
# The last two dates are daylight saving transitions in the test session's time zone.
DAYS = [
    dt.date(2017, 8, 28) + dt.timedelta(offset)
    for offset in (0, 3, 4, 5, 6, 7, 8, 9, 10, 21)
]
DAYS += [
    dt.date(2016, 9, 5),
    dt.date(2018, 3, 10),
    dt.date(2017, 11, 5),
    dt.date(2018, 3, 11),
]
TIMES = [
    "0:00:00",
    "0:04:59",
    "1:59:30",
    "02:09:30",
    "2:09:30",
    "2:24:30",
    "23:50:00",
    "23:59:59",
]
TYPICAL_VALUES = {
    "omd_id": ["HOT"] * 30 + [f"S{number}" for number in range(60)] + ["s1", "S1 "],
    "network": ["AAA", "BBB"],
    "uniform_network": ["Alpha", "Alpha", "Beta", "alpha"],
    "property": [f"Show {letter}" for letter in "ABCDEFG"],
    "spot_starttime": TIMES * 2 + ["24:00:00", "7:05", "7:5:00", "7:05:00 PM"],
    "program_starttime": ["8:00:00 PM", "8:00:00 PM ", "8:00:00 pm"],
    "property_starttime": ["8:00:00 PM", "8:00:00 PM "],
    "spotlength": [":15", ":30", ":60", ":300", "30"],
    "c_b_s": [
        "National Cable",
        "National Cable",
        "National Broadcast",
        "Syndication",
        "cable",
    ],
    "buy_type_category": ["Fixed", "FIXED", "DR", "DR", "dr", "Bonus", "DR "],
    "message": ["ACOM", "DNA", "DUAL", "dna"],
    "daypart": ["Prime", "Daytime"],
    "quarter": ["3Q17", "1Q18"],
    "isci": [f"C{number}" for number in range(150)],
    "isci_adjusted": [f"C{number}" for number in range(100, 200)] + [None] * 300,
    "creative_title_uniform": ["Kid's Story", "Kids ^Story", "Kid�s Story", "Other"],
    "outlier": ["N", "N", "N", "Y", "y"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    gen = _TestDataGenerator(seed)
    spot_files = {
        "a_2018-03-16_resent_2018-04-01.csv": gen.spots(60),
        "m 2018-03-09 it's +1%.csv": gen.spots(40),
        "z_2018-03-16.csv": gen.spots(60),
        "b_2018-03-13.csv": gen.spots(40),
        "c_2018-03-14.csv": [{"omd_id": "NA"}],
        "n_2018-02-30_2018-03-30.csv": gen.spots(5),
        "n_2118-03-30.csv": gen.spots(5),
        "working copy.csv": gen.spots(5),
    }
    spot_files["d_2018-03-15.csv"] = [
        gen.restated(row) for row in spot_files["z_2018-03-16.csv"]
    ]
    vendor_files = (
        "v 2018-03-14.csv",
        "v 2018-03-16 a.csv",
        "v 2018-03-16 [b].csv",
        "x.csv",
    )
    return {
        "spot_deliveries": numbered(spot_files),
        "attribution_deliveries": numbered(
            {name: gen.attribution(35) for name in vendor_files}
        ),
        "early_delivery_lines": numbered(gen.early_files()),
        "legacy_spots": gen.with_copies([gen.legacy_spot() for _ in range(60)]),
        **gen.facts(),
        **gen.dimensions(),
    }


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def value(
        self, field: str, dirt: float = 0.15, line_breaks: bool = True
    ) -> str | None:
        dtype = type_of(field)
        if self.random.random() < dirt:
            text = EDGE_CASE_TEXT + LINE_BREAKS * line_breaks
            return self.pick(
                NULL_MARKERS
                + {"date": EDGE_CASE_DATES, "string": text}.get(
                    dtype, EDGE_CASE_NUMBERS
                )
            )
        if dtype == "date":
            day = self.pick(DAYS)
            return f"{day.month}/{day.day}/{day.year}"
        if dtype == "string":
            return self.pick(TYPICAL_VALUES.get(field, [f"{field} 1", f"{field} 2"]))
        return f"{self.random.randrange(1, 400_000) / 100:,}"

    def spots(self, count: int) -> list[dict]:
        rows = [
            {field: self.value(field) for field in SPOT_FIELDS} for _ in range(count)
        ]
        duplicate_row = {field: self.value(field, dirt=0) for field in SPOT_FIELDS}
        return rows + [{**duplicate_row, "spot_starttime": "2:09:30"}] * (count // 4)

    def restated(self, row: dict) -> dict:
        reformatted = {"grps": f"{row['grps']},"}
        return row | self.pick(
            [{}, reformatted, {f: self.value(f) for f in ("spot_rate", "dp")}]
        )

    def attribution(self, count: int) -> list[dict]:
        fields = (
            "omd_id",
            "lift_total",
            "lift_acom",
            "lift_dna",
            "outlier",
            "outlier_category",
        )
        return [{field: self.value(field) for field in fields} for _ in range(count)]

    def early_files(self) -> dict[str, list[dict]]:
        def to_csv_line(cells) -> str:
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(cells)
            return buffer.getvalue()

        def generate_csv_lines(header, count: int, dirt: float) -> list[str]:
            records = (
                [self.value(f, dirt, False) for f in header] for _ in range(count)
            )
            return [to_csv_line(header), *map(to_csv_line, records)]

        malformed_lines = [
            "",
            'AAA,"cut off',
            'a"b,c',
            '"a"b,c',
            "AAA,short",
            "," * 30,
            '""',
            " ",
        ]
        valid_lines = generate_csv_lines(EARLY_FIELDS, 3, dirt=0)
        files = {
            "e_2018-03-16_0.csv": generate_csv_lines(EARLY_FIELDS, 30, 0.15)
            + malformed_lines,
            "e_2018-03-16_1.csv": generate_csv_lines(
                ("extra", *reversed(EARLY_FIELDS[1:]), "dp"), 20, 0.15
            ),
            "e_2018-03-16_2.csv": ["", *valid_lines[1:]],
            "e_2018-03-09_0.csv": ['"broken', *valid_lines[1:], "caf�" + ",NA" * 20],
            "e_2018-03-09_1.csv": valid_lines[:1],
            "e_2018-03-09_2.csv": [*valid_lines, "", *valid_lines[1:]],
            "e_2018-03-09_3.csv": [*valid_lines, "," * 8 + "9/4/17" + "," * 12],
            "types.csv": [
                'network,"b""",c,,e,f',
                "1,1,1,,1,1",
                f'+2,2.5,NA,,"1,2",{"9" * 19}',
            ],
        }
        return {
            name: [{"line_text": text} for text in lines]
            for name, lines in files.items()
        }

    def legacy_spot(self) -> dict:
        date_columns = (
            "spot_date",
            "broadcast_week",
            "broadcast_month",
            "calendar_spotdate",
        )
        numeric_columns = (
            "net_spend",
            "spend",
            "full_rate",
            "imps_000",
            "adj_impressions",
            "grps",
        )
        return {
            "id": self.pick([None, *range(40)]),
            **{
                name: self.value(name) for name in (*LEGACY_WIDTHS, "creative_campaign")
            },
            **{name: self.pick([None, *DAYS]) for name in date_columns},
            **{
                name: self.maybe(Decimal(self.pick(range(-500, 9000))) / 8)
                for name in numeric_columns
            },
        }

    def maybe(self, *values):
        return None if self.random.random() < 0.05 else self.pick(values)

    def moment(self) -> dt.datetime | None:
        day = self.pick([*DAYS, dt.date(2015, 12, 31), dt.date(2016, 1, 1)])
        start = dt.datetime.strptime(f"{day} {self.pick(TIMES)}", "%Y-%m-%d %H:%M:%S")
        offset = self.pick(
            [-300.000001, -300, -0.000001, 0, 45, 299.999999, 300, 599.999999, 600]
        )
        return self.maybe(start + dt.timedelta(seconds=offset))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + rows[:5] + rows[:1] * (len(rows) // 2)

    def facts(self) -> dict[str, list[dict]]:
        site_ids = (3713, 3713, 3713, 5)
        foreign_keys = (1, 1, 1, 2, 3, 99)
        quantities = (-1, 0, 1, 1, 2)
        promotion_ids = range(1, 9)
        table_specs = {
            ("fact_visits", "servertimemst", 700): {
                "visitorid": range(40),
                "siteid": site_ids,
                "useragentstring": (
                    "Browser",
                    "Browser",
                    "browser",
                    "SomeBot",
                    "unlisted",
                ),
                "entrypagenameid": foreign_keys,
                "firstpromotionid": promotion_ids,
                "entryusertypeid": (0, 0, 5, 1, 99),
                "bouncedvisit": (0, 0, 1),
                "spidervisit": (0, 0, 0, 0, 1),
                "visitnumber": (0, 1, 2, 3),
                "visittraffictype": ("core brand", "dna brand", "Core Brand"),
            },
            ("fact_registrant", "registrationdate", 60): {
                "prospectid": foreign_keys,
                "registrationsiteid": site_ids,
                "externalregistrantpromotionid": promotion_ids,
            },
            ("fact_subscription", "signupcreatedate", 120): {
                "signupquantity": quantities,
                "netbillthroughquantity": quantities,
                "programinid": foreign_keys,
                "promotionid": promotion_ids,
                "subscriptiontypeid": foreign_keys,
                "countryid": foreign_keys,
            },
            ("fact_netsales", "ordercreatedate", 80): {
                "netsalesquantity": quantities,
                "promotionid": promotion_ids,
                "productid": foreign_keys,
                "siteid": site_ids,
            },
        }
        return {
            table: self.with_copies(
                [
                    {
                        time_column: self.moment(),
                        **{name: self.maybe(*columns[name]) for name in columns},
                    }
                    for _ in range(count)
                ]
            )
            for (table, time_column, count), columns in table_specs.items()
        }

    @staticmethod
    def dimensions() -> dict[str, list[dict]]:
        def make_rows(columns: str, *values, **constants) -> list[dict]:
            records = (
                value if isinstance(value, tuple) else (value,) for value in values
            )
            return [dict(zip(columns.split(), row), **constants) for row in records]

        return {
            "dim_useragent": make_rows(
                "useragentstring", "Browser", "Browser", "SomeBot", None
            ),
            "dim_promotion": make_rows(
                "promotionid subchannel",
                (1, "Direct"),
                (1, "Direct"),
                (1, "Email"),
                (2, "Paid Search – Brand"),
                (3, "Paid Search - Brand"),
                (4, "Web Property"),
                (5, None),
                (6, "Unknown"),
                (7, "Paid Search Brand"),
                (None, "Direct"),
            ),
            "dim_product": make_rows(
                "productid sku", (1, "K1"), (1, "K2"), (2, "k1"), (3, None)
            ),
            "dim_lookup": [
                *make_rows("siteid", 3713, 3713, 5, None, dim_name="site"),
                *make_rows("siteid", 3713, dim_name="Site"),
                *make_rows(
                    "entrypagenameid", 1, 2, 2, 3, dim_name="entrypage", siteid=3713
                ),
                *make_rows("usertypeid", 0, 1, 5, 5, dim_name="usertype"),
                *make_rows(
                    "subscriptiontypeid", 1, 2, 2, 3, dim_name="subscriptiontype"
                ),
                *make_rows(
                    "programinid programinparentdescription",
                    (1, "New"),
                    (1, "Renewal"),
                    (2, "New"),
                    (2, "New"),
                    (3, "new"),
                    dim_name="program",
                ),
                *make_rows(
                    "countryid countrysubregiondescription",
                    (1, "US"),
                    (2, "US"),
                    (3, "US "),
                    dim_name="country",
                ),
                *make_rows("sku", "K1", "K1", "K2", None, dim_name="kit"),
            ],
        }
