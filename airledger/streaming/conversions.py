"""Incrementally update visit counts and acquisition costs from streaming fact tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.periods import hour_start, period_start
from airledger.plans.conversions import CORE_TRAFFIC, DNA_TRAFFIC, Conversions
from airledger.reports.grids import with_cost_ratios
from airledger.reports.spend import compute_period_spend
from airledger.storage.scratch import checkpointed
from airledger.streaming.runs import (
    StreamRun,
    append_deduplicated,
    merge_batch_idempotent,
    sum_columns,
    upsert_batch_idempotent,
)

_VISIT_CONDITIONS = {
    "visits": "true",
    "bounced": "bouncedvisit = 1",
    "core_visits": f"bouncedvisit = 0 AND visittraffictype = '{CORE_TRAFFIC}'",
    "dna_visits": f"bouncedvisit = 0 AND visittraffictype = '{DNA_TRAFFIC}'",
}
_ORDER_TOTALS = ("tv_signups", "tv_subscriptions", "tv_kits_sold")


def start_hourly_visits(visits: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain deduplicated counts of tracked human visits per site and hour in ``run.result``."""
    seen_visits = run.table("seen_visits", ["month_of"])
    indicators = [
        F.expr(f"if({condition}, 1L, 0L) AS {name}")
        for name, condition in _VISIT_CONDITIONS.items()
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_visits = append_deduplicated(seen_visits, batch_id, batch)
        increments = new_visits.select(
            "siteid", hour_start("servertimemst").alias("hour_of"), *indicators
        )
        upsert_batch_idempotent(run.result, batch_id, increments, ["siteid", "hour_of"])

    tracked = visits.filter(
        "servertimemst IS NOT NULL AND spidervisit = 0 AND visitnumber <> 0"
    )
    visits_with_month = tracked.select("*", period_start("servertimemst", "month"))
    return run.start(visits_with_month.writeStream.foreachBatch(process_batch))


def start_monthly_costs(
    master: DataFrame, streams: Conversions, run: StreamRun
) -> StreamingQuery:
    """Maintain monthly orders and costs in ``run.result``, restating months that get late data.

    Each micro-batch is aggregated as in the batch report, before joining any large dimension, and
    merged into a table with one row per month, so no watermark is needed. Spend is read once at
    startup.
    """
    spend = checkpointed(compute_period_spend(master).select("month_of", "tv_spend"))
    facts = {"signup": streams.signups, "kit": streams.kits}
    totals = run.table("order_totals")

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return (
            df.filter("month_of IS NOT NULL")
            .groupBy("month_of")
            .agg(*sum_columns(*_ORDER_TOTALS))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        signups, kits = (
            replace(fact, rows=batch.filter(F.col("fact") == name)).tv_totals("month")
            for name, fact in facts.items()
        )
        orders = signups.unionByName(kits, allowMissingColumns=True)
        with_spend = merge_batch_idempotent(
            totals, batch_id, orders, aggregate_by_month
        ).join(spend, "month_of", "left")
        run.result.replace(
            with_cost_ratios(with_spend.select(*spend.columns, *_ORDER_TOTALS))
        )

    signups, kits = (
        fact.rows.withColumn("fact", F.lit(name)) for name, fact in facts.items()
    )
    combined_stream = signups.unionByName(kits, allowMissingColumns=True)
    return run.start(combined_stream.writeStream.foreachBatch(process_batch))
