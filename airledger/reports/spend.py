"""Spend and impression reports built from the master table."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.buys import MESSAGES, MONTHLY_CLASSES, WEEKLY_CLASSES
from airledger.functions.measures import with_row_counts, safe_divide, total
from airledger.functions.periods import Period, period_start
from airledger.layouts import TOTAL_TYPE
from airledger.operators.series import daily_carryover, with_pct_change
from airledger.operators.sketches import weighted_quantiles
from airledger.storage.scratch import checkpointed

# The weekly report starts on a Friday, so its first week is partial.
WEEKLY_START_DATE = dt.date(2017, 9, 1)

CPM_QUANTILES = {"cpm_p10": 0.1, "cpm_p50": 0.5, "cpm_p90": 0.9, "cpm_p99": 0.99}

_SERIES_KEYS = ("uniform_network", "message")


def compute_weekly_spend(
    master: DataFrame, start_date: dt.date = WEEKLY_START_DATE
) -> DataFrame:
    """Sum weekly spend and booked impressions overall and for national and direct-response buys."""
    spots_in_range = master.filter(f"calendar_spotdate >= DATE '{start_date}'")
    return aggregate_weekly_totals(
        spots_in_range, period_start("calendar_spotdate", "week")
    )


def aggregate_weekly_totals(master: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the weekly report's measures by ``group_cols``."""
    return (
        with_row_counts(master)
        .groupBy(*group_cols)
        .agg(
            total("net_rate").alias("total_tv_spend"),
            total("imps_000").alias("total_imps"),
            *_build_class_aggregates(WEEKLY_CLASSES),
        )
    )


def compute_period_spend(master: DataFrame, period: Period = "month") -> DataFrame:
    """Sum spend and booked impressions per period: overall, by message and by buy category."""
    message_aggregates = [
        total(column, f"message = '{message}'").alias(f"{message.lower()}_{measure}")
        for message in MESSAGES
        for measure, column in (("spend", "net_rate"), ("imps", "imps_000"))
    ]
    return (
        with_row_counts(master)
        .groupBy(period_start("calendar_spotdate", period))
        .agg(
            total("net_rate").alias("tv_spend"),
            total("imps_000").alias("total_imps"),
            *message_aggregates,
            *_build_class_aggregates(MONTHLY_CLASSES),
        )
    )


def summarize_buy_classes(master: DataFrame) -> DataFrame:
    """Return each buy type's weekly and monthly class, with total spots, spend and impressions."""

    def build_case_expr(classes: Mapping[str, str]) -> str:
        cases = " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in classes.items()
        )
        return f"CASE {cases} ELSE 'neither' END"

    return _aggregate_totals(master, "buy_type_category", "c_b_s").selectExpr(
        "buy_type_category",
        "c_b_s",
        f"{build_case_expr(WEEKLY_CLASSES)} AS weekly_class",
        f"{build_case_expr(MONTHLY_CLASSES)} AS monthly_class",
        "spots",
        "spend",
        "imps",
    )


def compute_weekly_change(
    master: DataFrame, group_cols: Sequence[str] = _SERIES_KEYS
) -> DataFrame:
    """Compute the week-over-week change in spend and impressions within each group."""
    weekly_totals = _aggregate_totals(
        master, *group_cols, period_start("calendar_spotdate", "week")
    )
    dated_totals = weekly_totals.filter("calendar_week IS NOT NULL").drop("spots")
    return with_pct_change(dated_totals, ["spend", "imps"], "calendar_week", group_cols)


def spend_cube(master: DataFrame) -> DataFrame:
    """Compute totals by month, network, daypart and message, with all subtotals.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension. The cube runs on
    pre-aggregated totals to avoid expanding every spot row 16 times.
    """
    dimensions = ("uniform_network", "daypart", "message")
    month = period_start("calendar_spotdate", "month")
    return (
        _aggregate_totals(master, month, *dimensions, imps="imps_000_best_available")
        .cube("month_of", *dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(spots) AS spots"),
            F.expr(f"cast(sum(spend) AS {TOTAL_TYPE}) AS spend"),
            F.expr(f"cast(sum(imps) AS {TOTAL_TYPE}) AS imps"),
        )
        .select("rolled_up", "month_of", *dimensions, "spots", "spend", "imps")
        .withColumn("cpm", safe_divide("spend", "imps"))
    )


def top_programs(master: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top programs by spend per network and quarter, with their share of spend.

    Spark limits each group to ``top_n`` rows before the shuffle, and shares use a separate
    aggregation, so no single task has to process a network's entire schedule.
    """
    keys = ["uniform_network", "quarter_of"]
    valid_spots = master.dropna(
        subset=["uniform_network", "property", "calendar_spotdate", "net_rate"]
    )
    quarter = period_start("calendar_spotdate", "quarter")
    programs = checkpointed(
        _aggregate_totals(valid_spots, "uniform_network", quarter, "property")
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("spend"), "property")
    top = programs.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
    network_totals = programs.groupBy(*keys).agg(F.sum("spend").alias("network_spend"))
    share = safe_divide("spend", "network_spend").alias("spend_share")
    return top.join(network_totals, keys).select(
        *keys, "place", "property", "spots", "spend", share
    )


def estimate_cpm_quantiles(
    master: DataFrame, quantiles: Mapping[str, float] = CPM_QUANTILES
) -> DataFrame:
    """Estimate cost per thousand impressions (CPM) quantiles by network type and daypart."""
    paid_spots = with_row_counts(master).filter("net_rate > 0 AND imps_000 > 0")
    spot_cpms = paid_spots.withColumns(
        {"cpm": safe_divide("net_rate", "imps_000"), "spots": F.col("copies")}
    )
    return weighted_quantiles(
        spot_cpms, ["c_b_s", "daypart"], "cpm", "spots", quantiles
    )


def adstock(
    master: DataFrame, decay: float = 0.9, group_cols: Sequence[str] = _SERIES_KEYS
) -> DataFrame:
    """Compute daily adstock for each group, from its first day to its last.

    Adstock is the day's impressions plus ``decay`` times the previous day's adstock.
    """
    valid_spots = master.filter("calendar_spotdate IS NOT NULL AND imps_000 > 0")
    daily_imps = _aggregate_totals(
        valid_spots, *group_cols, period_start("calendar_spotdate", "day")
    ).drop("spots", "spend")
    return daily_carryover(
        daily_imps, "imps", "calendar_day", {"adstock": decay}, group_cols
    )


def _aggregate_totals(
    master: DataFrame, *group_cols: Column | str, imps: str = "imps_000"
) -> DataFrame:
    return (
        with_row_counts(master)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("spots"),
            total("net_rate").alias("spend"),
            total(imps).alias("imps"),
        )
    )


def _build_class_aggregates(classes: Mapping[str, str]) -> list[Column]:
    return [
        total(column, condition).alias(f"{name.lower()}_{measure}")
        for measure, column in (("spend", "net_rate"), ("imps", "imps_000"))
        for name, condition in classes.items()
    ]
