"""The master table: every airing from both agencies in a common schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import layouts
from airledger.functions.measures import with_row_counts
from airledger.operators.conform import (
    conform,
    truncate_to_widths,
    remove_character_from_columns,
)
from airledger.operators.numbering import sort_by_row_number, number_by_date

# Values of agency_dsc for the legacy and current agencies.
LEGACY_AGENCY = "Ocean"
CURRENT_AGENCY = "OMD"


def conform_legacy(legacy: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the legacy agency's rows to the master schema.

    That agency reported no measured impressions, so booked impressions are the best available.
    """
    df = truncate_to_widths(legacy, layouts.LEGACY_WIDTHS).selectExpr(
        "*", f"'{LEGACY_AGENCY}' AS agency_dsc", "imps_000 AS imps_000_best_available"
    )
    return conform(df, layouts.MASTER_COLUMNS, layouts.LEGACY_TO_MASTER, keep)


def conform_current(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the current agency's feed to the master schema."""
    df = feed.withColumn("agency_dsc", F.lit(CURRENT_AGENCY))
    return conform(df, layouts.MASTER_COLUMNS, layouts.FEED_TO_MASTER, keep)


def clean_titles(df: DataFrame) -> DataFrame:
    """Remove the carets that mark undecodable bytes from the creative titles."""
    return remove_character_from_columns(df, layouts.TITLE_FIELDS, "^")


def union_feeds(
    legacy: DataFrame, feed: DataFrame | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Union the legacy rows with the current feed, if given, preserving duplicates."""
    df = conform_legacy(legacy, keep)
    if feed is not None:
        df = df.unionByName(conform_current(feed, keep))
    return clean_titles(df)


def master_log(legacy: DataFrame, feed: DataFrame | None) -> DataFrame:
    """Build the master table, numbered 1..N by ``spot_date``.

    An input without a ``row_key`` is keyed by a hash of all its columns, so its duplicate rows are
    processed by the same task.
    """
    df = union_feeds(
        _with_row_key(legacy),
        None if feed is None else _with_row_key(feed),
        keep=["row_key"],
    )
    return number_by_date(df, "spot_date", "row_key", "row_number").drop("row_key")


def counted_master(legacy: DataFrame, weighted_feed: DataFrame) -> DataFrame:
    """Build the master weighted by ``copies``, without lift columns or row numbers.

    It gives the same report results as the stored master and is far cheaper to compute.
    """
    df = union_feeds(with_row_counts(legacy), weighted_feed, keep=["copies"])
    return df.drop(*layouts.LIFT_FIELDS)


def select_export_rows(master: DataFrame) -> DataFrame:
    """Select the stored master's export columns, sorted by row number."""
    return sort_by_row_number(conform(master, layouts.EXPORT_COLUMNS), "row_number")


def _with_row_key(df: DataFrame) -> DataFrame:
    return (
        df if "row_key" in df.columns else df.selectExpr("*", "xxhash64(*) AS row_key")
    )
