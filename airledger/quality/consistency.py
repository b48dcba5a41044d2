"""Consistency checks for values that are individually valid but conflict with each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import with_row_counts, total
from airledger.functions.periods import air_time
from airledger.operators.joins import salted_join
from airledger.storage.scratch import checkpointed

# The broadcast day starts at 06:00, and a broadcast week belongs to the month of its Sunday.
_BROADCAST_DAY = "date(air_time - INTERVAL 6 HOURS)"
_BROADCAST_WEEK = f"trunc({_BROADCAST_DAY}, 'week')"
_DAY_NAMES = "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"

# Expected value of each calendar field, derived from the calendar date and air time.
_CALENDAR_FIELDS = {
    "spot_date": _BROADCAST_DAY,
    "week_of": _BROADCAST_WEEK,
    "month": f"trunc({_BROADCAST_WEEK} + 6, 'month')",
    "broadcast_dow": f"get({_DAY_NAMES}, weekday({_BROADCAST_DAY}))",
    "calendar_month": "trunc(calendar_spotdate, 'month')",
    "calendar_dow": f"get({_DAY_NAMES}, weekday(calendar_spotdate))",
}

# Columns that reports use as grouping keys or in exact-match comparisons.
MATCHED_COLUMNS = (
    "uniform_network",
    "daypart",
    "message",
    "buy_type_category",
    "c_b_s",
)


def find_calendar_conflicts(spots: DataFrame) -> DataFrame:
    """Find calendar fields in typed spots that conflict with the air date and time.

    A mistyped year passes format validation, yet makes the quality gate reject the whole delivery.
    This identifies the line to correct. Fields that are null or cannot be derived are skipped.
    """
    comparisons = ", ".join(
        f"'{name}', string({name}), string({expected})"
        for name, expected in _CALENDAR_FIELDS.items()
    )
    stack_expr = f"stack({len(_CALENDAR_FIELDS)}, {comparisons})"
    return (
        spots.withColumn("air_time", air_time())
        .selectExpr(
            "delivery_date",
            "line_id",
            f"{stack_expr} AS (column_name, delivered, expected)",
        )
        .filter("delivered <> expected")
    )


def spelling_variants(
    master: DataFrame, columns: Sequence[str] = MATCHED_COLUMNS
) -> DataFrame:
    """Find values that differ from the most frequent spelling only in case or surrounding spaces.

    Each variant is listed with its spend. Reports match strings exactly, so that spend is either
    grouped separately or left unclassified.
    """
    spellings = checkpointed(
        with_row_counts(master)
        .unpivot(["net_rate", "copies"], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.sum("copies").alias("spots"), total("net_rate").alias("spend"))
        .withColumn("folded", F.expr("lower(trim(spelling))"))
    )
    group_keys = ["column_name", "folded"]
    canonical_spellings = spellings.groupBy(*group_keys).agg(
        F.expr("min_by(spelling, struct(-spots, spelling)) AS usual_spelling")
    )
    return (
        salted_join(spellings, canonical_spellings, group_keys, spread_left="spelling")
        .filter("spelling <> usual_spelling")
        .select("column_name", "spelling", "usual_spelling", "spots", "spend")
    )
