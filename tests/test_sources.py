"""Test loading source files and parsing raw CSV lines."""

import datetime as dt
import gzip
import random

import pytest

from airledger.layouts import SPOT_FIELDS
from airledger.sources.deliveries import filter_by_delivery, list_deliveries
from airledger.sources.loading import bulk_load, load_spot_files, parse_spot_lines
from airledger.storage.tables import VersionedTable
from tests.support import numbered, to_sorted_tuples, write_csv

VENDOR_HEADER = (
    "omd_id",
    "lift_total",
    "lift_acom",
    "lift_dna",
    "Outlier",
    "Outlier_Category",
)
FIELDS = ("omd_id", "spot_date", "spot_rate")
DAY = dt.date(2017, 9, 4)


@pytest.fixture
def lines(frame):
    def build_lines_df(**files):
        rows = numbered(
            {name: [{"text": line} for line in file] for name, file in files.items()}
        )
        records = [
            (row["line_id"], row["file_name"], row["text"]) for row in reversed(rows)
        ]
        return frame("line_id bigint, file_name string, line_text string", records)

    return build_lines_df


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: VersionedTable(spark, f"{tmp_path}/{name}")


@pytest.fixture
def tiny_splits(setting):
    setting("spark.sql.files.maxPartitionBytes", "700")
    setting("spark.sql.files.openCostInBytes", "0")


def test_load_spot_files_handles_special_file_names_and_gzip(spark, tmp_path, stored):
    file_names = [
        "_late 2017-09-04.csv",
        ".draft 2017-09-04.csv",
        "b 2017-09-04T10:30.csv",
    ]
    for name in file_names:
        write_csv(
            tmp_path / "in" / name, SPOT_FIELDS, [{"omd_id": "z\r\n"}, {"omd_id": "a"}]
        )
    archive = gzip.compress((tmp_path / "in" / file_names[0]).read_bytes())
    (tmp_path / "in/packed 2017-09-04.csv.gz").write_bytes(archive)
    (tmp_path / "in/cut.csv.gz").write_bytes(archive[:-5])
    quarantine = stored("quarantine")
    spots_df = load_spot_files(spark, f"{tmp_path}/in", quarantine)
    assert to_sorted_tuples(
        spots_df, "file_name", "delivery_date", "record_number", "omd_id"
    ) == [
        (name, DAY, *record)
        for name in sorted([*file_names, "packed 2017-09-04.csv"])
        for record in ((1, "z\r\n"), (2, "a"))
    ]
    [(name, reason)] = to_sorted_tuples(quarantine.read(), "file_name", "reason")
    assert f"{name} {reason}".startswith("cut.csv is a damaged archive")


def test_filter_by_delivery_handles_interleaved_file_names(frame):
    names = [
        "a 2018-01-02",
        "b 2018-01-01",
        "c",
        "d 2018-01-02",
        "e 2018-01-03",
        "f 2018-01-03",
    ]
    df = frame("file_name string", [(name,) for name in names])
    file_groups = [
        to_sorted_tuples(filter_by_delivery(df, delivery), "file_name")
        for delivery in list_deliveries(df)
    ]
    assert ["".join(name[0] for (name,) in files) for files in file_groups] == [
        "b",
        "ad",
        "ef",
    ]


def test_parse_spot_lines_quarantines_malformed_lines_with_reason(lines, stored):
    quarantine = stored("quarantine")
    lines_df = lines(
        a=["spot_rate,omd_id", '"1,000",x', "", "2", '3,"y', "4,z,extra"],
        b=["", "5,w"],
    )
    parsed_df = parse_spot_lines(lines_df, quarantine, FIELDS)
    assert to_sorted_tuples(parsed_df, *FIELDS) == [(None, None, 2), ("x", None, 1000)]
    assert to_sorted_tuples(quarantine.read(), "file_name", "line_text", "reason") == [
        ("a", '3,"y', "broken quoting"),
        ("a", "4,z,extra", "more fields than the header"),
        ("b", "5,w", "more fields than the header"),
    ]


def test_bulk_load_is_atomic_per_file(lines, stored):
    table = stored("spots")
    rejects_table = stored("refusals")
    valid_line = "a�b,9/4/2017,5"
    lines_df = lines(
        good=["never,read", valid_line, ""],
        short=["header", valid_line, "x,9/4/2017"],
        iso_date=["header", valid_line, "x,2017-09-04,5"],
    )
    bulk_load(lines_df, table, rejects_table, FIELDS)
    loaded_df = bulk_load(
        lines(short=["header", "x,NA,"]), table, rejects_table, FIELDS
    )
    assert to_sorted_tuples(loaded_df) == [
        ("good", "a^b", DAY, 5),
        ("short", "x", None, None),
    ]
    assert to_sorted_tuples(rejects_table.read(), "file_name", "reason") == [
        ("iso_date", "unreadable spot_date"),
        ("short", "wrong number of fields"),
    ]
