"""Build the current agency's feed by joining its spots to the vendor's attribution data.

Feed rows include ``row_key``, a hash of their source line ids. It distinguishes duplicate
records, so that the master can be numbered deterministically and in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import quoted
from airledger.functions.values import mark_undecodable
from airledger.layouts import (
    EARLY_TO_FEED,
    FEED_FIELDS,
    LIFT_FIELDS,
    SPOT_FIELDS,
    TITLE_FIELDS,
    type_of,
)
from airledger.operators.conform import (
    conform,
    transform_columns,
    remove_character_from_columns,
    cast_fields,
)
from airledger.operators.joins import JoinType, salted_join, lookup_join
from airledger.operators.numbering import number_by_id


def join_attribution(
    spots: DataFrame, attribution: DataFrame, match_missing_ids: bool = False
) -> DataFrame:
    """Left-join the vendor's lift and outlier fields to spots on the typed ``omd_id``.

    A spot appears once per matching attribution row. Null ids never match, unless
    ``match_missing_ids`` is set to make the join null-safe.
    """
    if match_missing_ids:
        fill_values = {"omd_id": ""}
        joined = join_attribution(
            spots.fillna(fill_values), attribution.fillna(fill_values)
        )
        return joined.withColumn("omd_id", F.expr("nullif(omd_id, '')"))
    lifts = attribution.selectExpr(
        "omd_id", "line_id AS attribution_line_id", *LIFT_FIELDS
    )
    return salted_join(
        spots,
        lifts,
        ["omd_id"],
        "left",
        spread_left="line_id",
        spread_right="attribution_line_id",
    )


def normalize_feed_text(spots: DataFrame) -> DataFrame:
    """Replace undecodable bytes with carets and remove apostrophes from titles."""
    string_columns = [
        name
        for name in spots.columns
        if name in FEED_FIELDS and type_of(name) == "string"
    ]
    marked = transform_columns(
        spots, string_columns, lambda name: mark_undecodable(quoted(name))
    )
    return remove_character_from_columns(marked, TITLE_FIELDS, "'")


def build_current_feed(
    raw_spots: DataFrame, attribution: DataFrame | None
) -> DataFrame:
    """Build the 61-column feed from one raw spot delivery and optional typed attribution.

    Fields are cast after the join's shuffle, which distributes the work across all tasks instead of
    only those that read the delivery's files.
    """
    df = cast_fields(raw_spots, ["omd_id"])
    line_id_columns = ["line_id"]
    if attribution is not None:
        df = join_attribution(df, attribution)
        line_id_columns = ["line_id", "attribution_line_id"]
    keyed = df.withColumn("row_key", F.xxhash64(*line_id_columns))
    normalized = normalize_feed_text(cast_fields(keyed, set(SPOT_FIELDS) - {"omd_id"}))
    return conform(normalized, FEED_FIELDS, keep=["row_key"])


def with_integer_ids(records: DataFrame) -> DataFrame:
    """Replace a delivery's ids with 1..N in file order, as the first column."""
    other_columns = [name for name in records.columns if name != "omd_id"]
    return number_by_id(records.drop("omd_id"), "line_id", "omd_id").select(
        "omd_id", *other_columns
    )


def build_early_feed(records: DataFrame) -> DataFrame:
    """Conform an early delivery's typed records to the feed schema without normalizing text."""
    keyed = records.withColumn("row_key", F.xxhash64("line_id"))
    return conform(keyed, FEED_FIELDS, EARLY_TO_FEED, keep=["row_key"])


def with_attribution_summary(
    spots: DataFrame,
    attribution: DataFrame,
    how: JoinType = "left",
    **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` of each spot's attribution rows, keeping one row per spot."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    summary = attribution.groupBy("omd_id").agg(*agg_exprs)
    return salted_join(spots, summary, ["omd_id"], how, spread_left="line_id")


def build_weighted_feed(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return the feed's spot fields, one row per spot, weighted by its feed row count ``copies``.

    Only duplicate attribution ids affect the weight, so only those are joined. As long as there
    are few of them, the spots are not shuffled.
    """
    duplicate_ids = (
        attribution.groupBy("omd_id")
        .agg(F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(spots, duplicate_ids, ["omd_id"], "left", spread="line_id")
    return normalize_feed_text(joined).withColumn(
        "copies", F.expr("coalesce(copies, 1)")
    )


def build_weighted_lift(
    spots: DataFrame, attribution: DataFrame, condition: str
) -> DataFrame:
    """Return weighted feed rows whose attribution satisfies the SQL predicate ``condition``.

    The three lift columns are summed over each spot's matching attribution rows.
    """
    lift_sums = {name: F.sum(name) for name in ("lift_total", "lift_acom", "lift_dna")}
    filtered = attribution.filter(condition)
    return normalize_feed_text(
        with_attribution_summary(
            spots, filtered, "inner", copies=F.count("*"), **lift_sums
        )
    )
