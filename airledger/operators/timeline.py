"""Time-series operators that compare nearby rows without a cross join.

Inputs have an integer ``second`` column. Windows are partitioned by day with at most one row per
second, and rows near midnight are replicated to the adjacent day, so window sizes stay bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import zero_if_null
from airledger.functions.periods import SECONDS_PER_DAY
from airledger.operators.joins import salted_join

_IS_ORIGINAL_DAY = f"_day = second DIV {SECONDS_PER_DAY}"
_BITS_PER_BUCKET = 12


def count_events_before_after(
    anchors: DataFrame, events: DataFrame, reach: int
) -> DataFrame:
    """Count the events ``before`` and ``after`` each distinct second t in ``anchors``.

    The counts cover [t - reach, t) and [t, t + reach), computed as differences of a running count.
    """
    per_second = (
        events.selectExpr("second", "1 AS events", "false AS wanted")
        .unionByName(anchors.selectExpr("second", "0 AS events", "true AS wanted"))
        .groupBy("second")
        .agg(F.expr("sum(events) AS events"), F.expr("bool_or(wanted) AS wanted"))
    )
    day_window = Window.partitionBy("_day").orderBy("second")
    count_at_start, count_at_anchor, count_at_end = (
        zero_if_null(
            F.sum("events").over(
                day_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            )
        )
        for offset in (-reach, 0, reach)
    )
    return (
        _replicate_to_adjacent_days(per_second, look_back=reach, look_ahead=reach)
        .withColumns(
            {
                "before": count_at_anchor - count_at_start,
                "after": count_at_end - count_at_anchor,
            }
        )
        .filter(f"wanted AND {_IS_ORIGINAL_DAY}")
        .select("second", "before", "after")
    )


def asof_join(events: DataFrame, anchors: DataFrame, reach: int) -> DataFrame:
    """Join each event to the latest anchor at or before it and under ``reach`` seconds earlier.

    ``anchors`` must be unique by second. Unmatched events are dropped. Each anchor is valid until
    the next one, and events are compared only with the intervals that overlap their own minute.
    """
    next_anchor_second = F.lead("second").over(
        Window.partitionBy("_day").orderBy("second")
    )
    intervals = (
        _replicate_to_adjacent_days(anchors, look_back=0, look_ahead=reach)
        .withColumn("_until", F.least(next_anchor_second, F.col("second") + reach))
        .filter(_IS_ORIGINAL_DAY)
        .selectExpr(
            "* EXCEPT (second, _day)",
            "second AS _from",
            "explode(sequence(second DIV 60, (_until - 1) DIV 60)) AS _minute",
        )
    )
    binned_events = events.withColumn("_minute", F.expr("second DIV 60"))
    return (
        salted_join(
            binned_events, intervals, ["_minute"], spread_left=F.spark_partition_id()
        )
        .filter("_from <= second AND second < _until")
        .drop("_minute", "_from", "_until")
    )


def with_previous_row(
    df: DataFrame,
    group_columns: Sequence[str],
    id_column: str,
    lag_columns: Sequence[str],
    reach: int,
) -> DataFrame:
    """Return the rows whose predecessor in the group is under ``reach`` seconds earlier.

    Rows are ordered by second, then by the unique ``id_column``. The ``previous`` struct holds the
    predecessor's second, id and ``lag_columns``.

    Any number of rows may share a second, so the lag is computed over progressively wider windows:
    id buckets within a second, the whole second, then the day. Only the first row of each window
    partition remains unresolved at the next level, where it represents that partition's last row.
    """
    resolved_row_salt = F.when(F.col("previous").isNotNull(), F.col(id_column))
    current_row = F.struct("second", id_column, *lag_columns)
    lagged = df.withColumns({"_last": current_row, "previous": F.lit(None)})
    for id_bucket in (*_build_id_buckets(df, group_columns, id_column), F.lit(0)):
        bucket_window = Window.partitionBy(
            *group_columns, "second", id_bucket, resolved_row_salt
        ).orderBy(id_column)
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged = lagged.withColumns(
            {
                "previous": F.coalesce("previous", F.lag("_last").over(bucket_window)),
                "_last": F.last("_last").over(unbounded_window),
            }
        )
    day_window = Window.partitionBy(*group_columns, "_day", resolved_row_salt).orderBy(
        "second"
    )
    return (
        _replicate_to_adjacent_days(lagged, look_back=reach, look_ahead=0)
        .withColumn("previous", F.coalesce("previous", F.lag("_last").over(day_window)))
        .filter(f"{_IS_ORIGINAL_DAY} AND second - previous.second < {reach}")
        .drop("_day", "_last")
    )


def _build_id_buckets(
    df: DataFrame, group_columns: Sequence[str], id_column: str
) -> list[Column]:
    """Build nested id buckets that bound window sizes for skewed seconds, for any id range."""
    skewed_seconds = (
        df.groupBy(*group_columns, "second")
        .agg(
            F.count("*").alias("size"),
            F.max(id_column).bitwiseXOR(F.min(id_column)).alias("differing"),
        )
        .filter(F.col("size") > 2**_BITS_PER_BUCKET)
    )
    [num_bits] = skewed_seconds.select(F.max(F.length(F.bin("differing")))).first()
    return [
        F.shiftright(id_column, shift)
        for shift in range(_BITS_PER_BUCKET, num_bits or 0, _BITS_PER_BUCKET)
    ]


def _replicate_to_adjacent_days(
    df: DataFrame, look_back: int, look_ahead: int
) -> DataFrame:
    """Replicate each row to every ``_day`` whose look-back or look-ahead range includes it."""
    first_day = f"(second - {look_ahead}) DIV {SECONDS_PER_DAY}"
    last_day = f"(second + {look_back}) DIV {SECONDS_PER_DAY}"
    return df.selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS _day")
