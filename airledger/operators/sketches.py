"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import quoted

# Each of these adds at most 0.1% to the rank error of a weighted quantile.
_POINTS_PER_CLASS = 500
_RANK_ACCURACY = 2_000
_WEIGHT_CLASS_RATIO = 1.001


def weighted_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Approximate quantiles of ``value_column`` per group, with ``weight_column`` as frequencies.

    Returns the total weight and one column per entry of ``quantiles``, each within 0.3% in rank.
    Spark's sketch does not support weights, so rows of nearly equal weight are sketched together.
    Each sketch is reduced to evenly spaced points that share its weight, and those are ranked.
    """
    midpoints = ", ".join(
        f"{(k + 0.5) / _POINTS_PER_CLASS}D" for k in range(_POINTS_PER_CLASS)
    )
    points_expr = f"percentile_approx({quoted(value_column)}, array({midpoints}), {_RANK_ACCURACY})"
    weight_classes = df.groupBy(
        *group_columns, F.floor(F.log(_WEIGHT_CLASS_RATIO, weight_column))
    ).agg(F.sum(weight_column).alias("_weight"), F.expr(points_expr).alias("_points"))
    aggregated = (
        weight_classes.select(*group_columns, "_weight", F.posexplode("_points"))
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(_weight) FILTER (WHERE pos = 0)").alias(weight_column),
            F.percentile("col", list(quantiles.values()), F.col("_weight")).alias(
                "_quantiles"
            ),
        )
    )
    quantile_columns = (
        F.col("_quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated.select(*group_columns, weight_column, *quantile_columns)


def frequent_values(
    df: DataFrame, column: str, share: float, slack: float
) -> DataFrame:
    """Return values found in at least ``share`` of the non-null rows, as ``value`` and ``rows``.

    Values with a frequency below ``share - slack`` are never returned, and count error is at most
    ``slack / 2`` times the non-null row count. Runs in a single pass and shuffles only sketches.
    """
    threshold = share - slack / 2
    # The sketch's count error is at most 3.5 / max_items_tracked of the row count.
    top_k = math.ceil(1 / (share - slack))
    max_items_tracked = math.ceil(10 / slack)
    sketch_expr = f"approx_top_k({quoted(column)}, {top_k}, {max_items_tracked})"
    return (
        df.filter(F.col(column).isNotNull())
        .selectExpr("count(*) AS total", f"{sketch_expr} AS top")
        .selectExpr("total", "inline(top) AS (value, rows)")
        .filter(F.col("rows") >= F.col("total") * threshold)
        .drop("total")
    )
