"""Entry points that run each streaming job on the available data in a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.conversions import Conversions
from airledger.plans.inputs import Inputs
from airledger.streaming import conversions, deliveries
from airledger.streaming.runs import StreamRun


def stream_delivery_checks(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Update each spot delivery's validation scorecard as its files arrive."""
    inputs, run = _prepare_run(spark, data_dir, run)
    deliveries.start_scorecards(
        inputs.stream("spot_deliveries"), run
    ).awaitTermination()
    return run.result.read()


def stream_attribution_join(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Join spots to their attributed lift as soon as both have arrived, in either order."""
    inputs, run = _prepare_run(spark, data_dir, run)
    spots = inputs.stream("spot_deliveries")
    attribution = inputs.stream("attribution_deliveries")
    deliveries.start_attribution_pairs(spots, attribution, run).awaitTermination()
    return run.result.read()


def stream_weekly_spend(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Update weekly spend, with each newer delivery superseding the previous one."""
    inputs, run = _prepare_run(spark, data_dir, run)
    spots = inputs.stream("spot_deliveries")
    deliveries.start_weekly_spend(spots, inputs.legacy, run).awaitTermination()
    return run.result.read()


def stream_hourly_visits(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count visits per site and hour, handling late and duplicate rows."""
    inputs, run = _prepare_run(spark, data_dir, run)
    conversions.start_hourly_visits(
        inputs.stream("fact_visits"), run
    ).awaitTermination()
    return run.result.read()


def stream_monthly_costs(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Update monthly cost per order as signups, kit sales and returns arrive."""
    inputs, run = _prepare_run(spark, data_dir, run)
    streams = Conversions(inputs, streaming=True)
    conversions.start_monthly_costs(
        inputs.counted_master, streams, run
    ).awaitTermination()
    return run.result.read()


def _prepare_run(
    spark: SparkSession, data_dir: str, run: StreamRun | None
) -> tuple[Inputs, StreamRun]:
    run = run or StreamRun.temporary(spark)
    return Inputs(run.spark, data_dir), run
