"""Schedule compliance reports that check whether a delivery's typed spots aired as booked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import safe_divide
from airledger.functions.periods import air_time, clock_seconds
from airledger.layouts import TOTAL_TYPE
from airledger.operators.timeline import with_previous_row


def get_timed_spots(spots: DataFrame) -> DataFrame:
    """Add ``air_time`` and its timeline ``second``, dropping spots with no air time."""
    timed_spots = spots.withColumn("air_time", air_time()).filter(
        "air_time IS NOT NULL"
    )
    return timed_spots.withColumn("second", clock_seconds("air_time"))


def compute_audience_delivery(spots: DataFrame) -> DataFrame:
    """Compare booked and measured impressions by network and quarter, including any shortfall."""
    measured_filter = "FILTER (WHERE imps_000 > 0 AND imps_000_actual_c3 IS NOT NULL)"
    shortfall_expr = "if(actual_imps > booked_imps, 0, booked_imps - actual_imps)"
    return (
        spots.groupBy("uniform_network", "quarter")
        .agg(
            F.expr("count(*) AS spots"),
            F.expr(f"count(*) {measured_filter} AS measured_spots"),
            F.expr(f"sum(imps_000) {measured_filter} AS booked_imps"),
            F.expr(f"sum(imps_000_actual_c3) {measured_filter} AS actual_imps"),
        )
        .withColumns(
            {
                "delivery_index": safe_divide("actual_imps", "booked_imps"),
                "shortfall_imps": F.expr(f"cast({shortfall_expr} AS {TOTAL_TYPE})"),
            }
        )
    )


def spot_separation(spots: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """Return spots that aired less than ``min_gap_seconds`` after another on the same network."""
    timed_spots = get_timed_spots(spots.filter("uniform_network IS NOT NULL"))
    violations = with_previous_row(
        timed_spots, ["uniform_network"], "line_id", ["isci"], min_gap_seconds
    )
    return violations.selectExpr(
        "line_id",
        "uniform_network",
        "air_time",
        "spot_rate",
        "previous.line_id AS previous_line_id",
        "second - previous.second AS gap_seconds",
        "(isci = previous.isci) IS TRUE AS same_creative",
    )
