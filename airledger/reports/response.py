"""Spot response reports based on vendor attribution and first-party site visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import safe_divide, total
from airledger.functions.periods import clock_seconds
from airledger.layouts import TOTAL_TYPE
from airledger.operators.joins import salted_join
from airledger.operators.numbering import rank_by_amount
from airledger.operators.timeline import asof_join, count_events_before_after
from airledger.plans.conversions import CORE_TRAFFIC, DNA_TRAFFIC
from airledger.plans.feed import build_weighted_lift, with_attribution_summary
from airledger.reports.schedule import get_timed_spots
from airledger.storage.scratch import checkpointed

# Matches attribution rows with a non-null lift that the vendor did not flag as an outlier.
VALID_LIFT_CONDITION = "lift_total IS NOT NULL AND outlier IS DISTINCT FROM 'Y'"


def cost_per_lift(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Rank network and daypart buys within each message by spend per unit of valid lift."""
    lift_cols = ("lift_total", "lift_acom", "lift_dna")
    buys = (
        build_weighted_lift(spots, attribution, VALID_LIFT_CONDITION)
        .filter("spot_rate IS NOT NULL")
        .groupBy("message", "uniform_network", "daypart")
        .agg(
            F.sum("copies").alias("spots"),
            total("spot_rate").alias("spend"),
            *(F.sum(column).cast(TOTAL_TYPE).alias(column) for column in lift_cols),
        )
    )
    unit_cost = F.when(
        F.expr("spend > 0 AND lift_total > 0"), _exact_ratio("spend", "lift_total")
    )
    buys_with_cost = checkpointed(buys.withColumn("cost_per_lift", unit_cost))
    return rank_by_amount(
        buys_with_cost, "cost_per_lift", "cost_rank", within=["message"]
    )


def with_vendor_lift(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Add ``vendor_lift``, the mean lift across each spot's attribution rows."""
    mean_lift = safe_divide(F.sum("lift_total"), F.count("lift_total"))
    return with_attribution_summary(spots, attribution, vendor_lift=mean_lift)


def count_visits_around_spots(
    spots: DataFrame,
    attribution: DataFrame,
    visits: DataFrame,
    window_seconds: int = 300,
) -> DataFrame:
    """Return visit counts for the windows before and after each airing, with vendor lift.

    When windows overlap, a visit is counted for every matching spot.
    """
    timed_spots = get_timed_spots(with_vendor_lift(spots, attribution))
    airings = checkpointed(
        timed_spots.select("line_id", "air_time", "second", "vendor_lift")
    )
    visit_counts = count_events_before_after(
        airings, _with_timeline_second(visits), window_seconds
    )
    return salted_join(
        airings, visit_counts, ["second"], spread_left="line_id"
    ).selectExpr(
        "line_id",
        "air_time",
        "before AS visits_before",
        "after AS visits_after",
        "after - before AS excess_visits",
        "vendor_lift",
    )


def attribute_visits_to_last_spot(
    spots: DataFrame, visits: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Count brand visits per spot using last-touch attribution within ``window_seconds``.

    Ties on air time go to the first spot in file order.
    """
    airings = get_timed_spots(spots).select("line_id", "air_time", "second")
    deduped_airings = airings.groupBy("second").agg(F.min("line_id").alias("line_id"))
    brand_visits = (
        _with_timeline_second(visits)
        .filter(F.col("visittraffictype").isin(CORE_TRAFFIC, DNA_TRAFFIC))
        .select(
            "second",
            "visitorid",
            (F.col("visittraffictype") == CORE_TRAFFIC).alias("is_core"),
        )
    )
    visit_counts = (
        asof_join(brand_visits, deduped_airings, window_seconds)
        .groupBy("line_id")
        .agg(
            F.expr("count_if(is_core) AS core_visits"),
            F.expr("count_if(NOT is_core) AS dna_visits"),
            F.expr("count(DISTINCT visitorid) AS visitors"),
        )
    )
    return airings.drop("second").join(visit_counts, "line_id", "left").fillna(0)


def _with_timeline_second(visits: DataFrame) -> DataFrame:
    return visits.withColumn("second", clock_seconds("servertimemst"))


def _exact_ratio(numerator: str, denominator: str) -> Column:
    """Scale decimals to whole numbers before dividing, so equal ratios yield identical doubles."""
    return safe_divide(F.col(numerator) * 100_000, F.col(denominator) * 100_000)
