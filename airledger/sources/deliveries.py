"""List and filter deliveries: groups of files with the same date in their names.

Each delivery is a full snapshot that replaces earlier ones. A file is undated and belongs to no
delivery if its name has no date, or if the first date is invalid or outside the years 1900-2099.
"""

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import literal, evaluate_once
from airledger.storage.scratch import checkpointed

# Matches the first YYYY-MM-DD substring and captures it only if the year is in range.
_FILE_DATE_PATTERN = r"((?:19|20)\d\d-\d\d-\d\d)|\d{4}-\d\d-\d\d"
_DELIVERY_DATE = (
    f"try_cast(regexp_extract(file_name, {literal(_FILE_DATE_PATTERN)}, 1) AS date)"
)


@dataclass(frozen=True)
class Delivery:
    """A delivery's date and the file name range that contains its rows.

    ``alone`` is true if no other file name falls in that range. ``fingerprint`` is a hash of the
    delivery's file names and row counts, so it changes when a file arrives late.
    """

    date: dt.date
    first_file: str
    last_file: str
    alone: bool = False
    fingerprint: int | None = None


def format_delivery_date(delivery_date: dt.date) -> str:
    """Format a delivery date as ``YYYY_MM_DD`` for published directory names."""
    return f"{delivery_date:%Y_%m_%d}"


def parse_delivery_date(file_name: str) -> dt.date | None:
    """Parse the delivery date from a file name, or return None if the file is undated."""
    match = re.search(_FILE_DATE_PATTERN, file_name, re.ASCII)
    try:
        return dt.date.fromisoformat(match[1]) if match and match[1] else None
    except ValueError:
        return None


def delivery_date() -> Column:
    """Return a column with the delivery date parsed from ``file_name``, or null if undated."""
    return F.expr(_DELIVERY_DATE)


def with_delivery_date(df: DataFrame) -> DataFrame:
    """Add ``delivery_date`` and drop rows from undated files."""
    dated_df = df.selectExpr("*", f"{evaluate_once(_DELIVERY_DATE)} AS delivery_date")
    return dated_df.filter("delivery_date IS NOT NULL")


def list_deliveries(df: DataFrame) -> list[Delivery]:
    """List the deliveries in a table, oldest first. There is at most one per calendar day."""
    files = df.groupBy("file_name").count()
    fingerprint_expr = F.bit_xor(F.xxhash64("file_name", "count"))
    summary = files.groupBy(delivery_date()).agg(
        F.min("file_name"), F.max("file_name"), fingerprint_expr
    )
    ranges = sorted(
        (first, last, date, fingerprint)
        for date, first, last, fingerprint in summary.collect()
    )
    deliveries, max_file_name = [], ""
    for (first, last, date, fingerprint), next_range in zip_longest(ranges, ranges[1:]):
        is_disjoint = max_file_name < first and (
            next_range is None or last < next_range[0]
        )
        max_file_name = max(max_file_name, last)
        if date is not None:
            deliveries.append(Delivery(date, first, last, is_disjoint, fingerprint))
    return sorted(deliveries, key=lambda delivery: delivery.date)


def filter_by_delivery(df: DataFrame, delivery: Delivery | None) -> DataFrame:
    """Filter to one delivery and add ``delivery_date``. Return no rows if ``delivery`` is None.

    The file name range is pushed down to the Parquet scan to skip reading other deliveries.
    """
    if delivery is None:
        return df.filter("false").withColumn("delivery_date", F.lit(None).cast("date"))
    date_literal = f"DATE '{delivery.date}'"
    predicate = f"file_name BETWEEN {literal(delivery.first_file)} AND {literal(delivery.last_file)}"
    if not delivery.alone:
        predicate += f" AND {_DELIVERY_DATE} = {date_literal}"
    return df.filter(predicate).selectExpr("*", f"{date_literal} AS delivery_date")


def get_last_two_deliveries(df: DataFrame) -> tuple[Delivery | None, Delivery | None]:
    """Return the ``(previous, latest)`` deliveries, with None for any that do not exist."""
    *_, previous, latest = None, None, *list_deliveries(df)
    return previous, latest


def get_latest_delivery(df: DataFrame) -> Delivery | None:
    return get_last_two_deliveries(df)[1]


def build_delivery_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List delivered files with their dates and line counts, flagging those a refresh would use."""
    tagged_dfs = (
        df.select(F.lit(name).alias("source_table"), "file_name")
        for name, df in tables.items()
    )
    files = checkpointed(
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("source_table", "file_name")
        .agg(F.count("*").alias("line_count"))
        .withColumn("delivery_date", delivery_date())
    )
    latest_dates = files.groupBy("source_table").agg(
        F.max("delivery_date").alias("newest")
    )
    return files.join(F.broadcast(latest_dates), "source_table").selectExpr(
        "source_table",
        "file_name",
        "delivery_date",
        "replace(cast(delivery_date AS string), '-', '_') AS stamp",
        "line_count",
        "coalesce(delivery_date = newest, false) AS is_newest",
    )
