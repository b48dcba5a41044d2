"""Cohort retention for spot-attributed visitors compared with other visitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.periods import clock_seconds, period_start
from airledger.operators.joins import salted_join
from airledger.operators.timeline import asof_join
from airledger.reports.schedule import get_timed_spots
from airledger.storage.scratch import checkpointed

_COHORT_KEYS = ("cohort_month", "after_spot", "message")


def compute_visitor_retention(
    master: DataFrame, visits: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Compute monthly retention for visitor cohorts based on the month of first visit.

    ``after_spot`` is true if a spot aired less than ``window_seconds`` before the first visit.
    ``message`` comes from the latest such spot; ties within a second go to the lexicographically
    smallest message. Visits are pre-aggregated by month, so even a shared visitor ID has only one
    row per month.
    """
    visitors = checkpointed(
        visits.filter("visitorid IS NOT NULL")
        .groupBy("visitorid", period_start("servertimemst", "month"))
        .agg(
            F.expr("count(*) AS visits"),
            F.min(clock_seconds("servertimemst")).alias("second"),
        )
        .groupBy("visitorid")
        .agg(
            F.expr("min(second) AS second"),
            F.expr("min(month_of) AS cohort_month"),
            F.expr("collect_list(struct(month_of, visits)) AS months"),
        )
    )
    airings = (
        get_timed_spots(master).groupBy("second").agg(F.expr("min(message) AS message"))
    )
    spot_matches = asof_join(
        visitors.select("second"), airings, window_seconds
    ).distinct()
    spot_matches = spot_matches.withColumn("after_spot", F.lit(True))
    activity = (
        salted_join(visitors, spot_matches, ["second"], "left", spread_left="visitorid")
        .fillna({"after_spot": False})
        .select(*_COHORT_KEYS, F.inline("months"))
        .groupBy(
            *_COHORT_KEYS,
            F.expr(
                "int(round(months_between(month_of, cohort_month))) AS months_since"
            ),
        )
        .agg(F.expr("count(*) AS active_visitors"), F.expr("sum(visits) AS visits"))
    )
    # Every visitor is active in their first month, so the maximum active count is the cohort size.
    size_expr = f"max(active_visitors) OVER (PARTITION BY {', '.join(_COHORT_KEYS)}) AS cohort_visitors"
    cohorts = activity.selectExpr(
        *_COHORT_KEYS, "months_since", size_expr, "active_visitors", "visits"
    )
    return cohorts.withColumn("retention", F.expr("active_visitors / cohort_visitors"))
