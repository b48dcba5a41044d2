"""Reach reports based on approximate distinct visitor counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import period_start
from airledger.operators.sketches import frequent_values
from airledger.plans.conversions import (
    CORE_TRAFFIC,
    DEFAULT_RULES,
    DNA_TRAFFIC,
    ConversionRules,
    filter_main_site_visits,
)

# HyperLogLog with 2**14 registers: a standard error of 0.8% in at most 16 KB.
_VISITOR_SKETCH = "hll_sketch_agg(visitorid, 14) AS sketch"


def unique_visitors(
    visits: DataFrame, rules: ConversionRules = DEFAULT_RULES
) -> DataFrame:
    """Count brand visits and estimate distinct visitors by month and traffic type, with subtotals.

    HLL sketches are built once, then merged to produce the subtotals and grand total.
    """
    engaged_visits = (
        filter_main_site_visits(visits, rules)
        .filter(f"servertimemst >= DATE '{rules.visits_since}'")
        .filter("bouncedvisit = 0 AND visitorid IS NOT NULL")
        .filter(F.col("visittraffictype").isin(CORE_TRAFFIC, DNA_TRAFFIC))
    )
    return (
        engaged_visits.groupBy(
            period_start("servertimemst", "month"), "visittraffictype"
        )
        .agg(F.expr("count(*) AS visits"), F.expr(_VISITOR_SKETCH))
        .cube("month_of", "visittraffictype")
        .agg(
            F.expr("sum(visits) AS visits"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS visitors"),
        )
        .withColumnRenamed("visittraffictype", "traffic")
        .fillna({"traffic": "either"})
    )


def rolling_visitors(
    visits: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count daily visits per site and estimate distinct visitors over each trailing window.

    One HLL sketch is built per site and day. Only the sketches are exploded across days.
    """
    daily_sketches = (
        visits.filter("spidervisit = 0")
        .dropna(subset=["servertimemst", "siteid", "visitorid"])
        .groupBy("siteid", period_start("servertimemst", "day"))
        .agg(F.expr("count(*) AS visits"), F.expr(_VISITOR_SKETCH))
    )
    visitor_exprs = (
        f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) visitors_{days}d"
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy("siteid", F.expr("date_add(calendar_day, age) AS visit_date"))
        .agg(
            F.expr("sum(visits) FILTER (WHERE age = 0) AS visits"),
            *map(F.expr, visitor_exprs),
        )
        .filter("visits IS NOT NULL")
    )


def find_frequent_keys(
    visits: DataFrame,
    columns: Sequence[str] = ("visitorid", "useragentstring"),
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find heavy hitters in ``columns``: values frequent enough to skew visit counts."""
    heavy_hitters = (
        frequent_values(visits, column, min_share, tolerance).select(
            F.lit(column).alias("key_column"),
            F.expr("string(value) AS key_value"),
            F.expr("rows AS visits"),
        )
        for column in columns
    )
    return reduce(DataFrame.unionByName, heavy_hitters)
