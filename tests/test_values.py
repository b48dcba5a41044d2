"""Test value parsing, date and time functions, and SQL literal escaping."""

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest

from airledger.functions import values
from airledger.functions.periods import (
    air_time,
    clock_seconds,
    hour_start,
    period_start,
)
from airledger.functions.sql_text import literal
from airledger.sources.deliveries import parse_delivery_date, delivery_date

LABOR_DAY = dt.date(2017, 9, 4)


@pytest.fixture
def read(frame):
    """Return a helper that applies a parser and maps each input string to its parsed value."""

    def apply_parser(parser, texts):
        df = frame("text string", [(text,) for text in texts])
        return dict(df.selectExpr("text", parser("text")).collect())

    return apply_parser


def test_null_markers_require_exact_match(read):
    expected = {
        "": None,
        "NA": None,
        "#N/A": None,
        "nan": None,
        " ": " ",
        "Na": "Na",
        "NA ": "NA ",
    }
    assert read(values.as_text, expected) == expected


def test_numbers_drop_commas_and_round_half_away_from_zero(read):
    expected = {
        "1,234.5": "1234.5",
        "+.5": "0.5",
        "7.": "7",
        "-0.000005": "-0.00001",
        "-0": "0",
    }
    assert read(values.as_number, expected) == {
        text: Decimal(n) for text, n in expected.items()
    }


def test_invalid_numbers_parse_to_null(read):
    texts = [
        "12F",
        "1e3",
        " 5",
        "5\n",
        "$5",
        "(5)",
        "1..2",
        ".",
        "-",
        "٣",
        "9999999999.999995",
    ]
    assert set(read(values.as_number, texts).values()) == {None}


def test_supported_date_formats_parse_to_same_date(read):
    assert set(
        read(values.as_date, ["9/4/2017", "09/04/17", "2017-09-04"]).values()
    ) == {LABOR_DAY}


def test_two_digit_years_parse_as_21st_century(read):
    assert read(values.as_date, ["1/2/98"]) == {"1/2/98": dt.date(2098, 1, 2)}


def test_invalid_dates_parse_to_null(read):
    texts = [
        "31/12/2017",
        "2/29/2017",
        "1/1/1899",
        "1/1/2100",
        "2017-9-4",
        "9/4/2017 ",
        "9/4/017",
    ]
    assert set(read(values.as_date, texts).values()) == {None}


def test_strict_dates_require_trailing_four_digit_year(read):
    expected = {"9/4/2017": LABOR_DAY, "9/4/17": None, "2017-09-04": None}
    assert read(values.as_strict_date, expected) == expected


def test_delivery_date_uses_first_date_in_file_name(frame):
    expected = {
        "spots_2017-09-04.csv": LABOR_DAY,
        "12017-09-045 resent 2018-01-01.csv": LABOR_DAY,
        "2017-02-30_2017-09-04.csv": None,
        "2117-09-04_2017-09-04.csv": None,
        "spots_2017-9-4.csv": None,
    }
    file_names_df = frame("file_name string", [(name,) for name in expected])
    assert (
        dict(file_names_df.select("file_name", delivery_date()).collect()) == expected
    )
    assert {name: parse_delivery_date(name) for name in expected} == expected


def test_times_in_daylight_saving_gap_are_not_shifted(frame):
    day = dt.date(2018, 3, 11)
    start_times = ["1:59:59", "02:30:00", "3:00:00", "24:00:00", "2:30"]
    df = frame(
        "calendar_spotdate date, spot_starttime string", [(day, s) for s in start_times]
    )
    air_times_df = df.select(air_time().alias("t")).dropna()
    seconds, hours, weeks = zip(
        *air_times_df.select(
            clock_seconds("t"), hour_start("t"), period_start("t", "week")
        ).collect()
    )
    assert [second - seconds[0] for second in seconds] == [0, 1801, 3601]
    assert hours == tuple(dt.datetime(2018, 3, 11, hour) for hour in (1, 2, 3))
    assert set(weeks) == {dt.date(2018, 3, 5)}


def test_literals_round_trip_through_sql_parser(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "\\u0041",
        "two\nlines",
        "%_",
        "${spark.master}",
        "é😀",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
