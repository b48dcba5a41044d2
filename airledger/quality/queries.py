"""Entry points for running the data quality checks on a folder of source tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.warehouse import Warehouse
from airledger.plans.feed import build_current_feed
from airledger.plans.inputs import Inputs
from airledger.quality import (
    changes,
    consistency,
    reconciliation,
)
from airledger.sources.deliveries import (
    with_delivery_date,
    filter_by_delivery,
    get_last_two_deliveries,
    list_deliveries,
)


def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered dates, weeks, months and weekdays that conflict with the spot's air time."""
    return consistency.find_calendar_conflicts(Inputs(spark, data_dir).all_spots)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of values that reports match exactly, with the affected spend."""
    return consistency.spelling_variants(Inputs(spark, data_dir).counted_master)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spots added, removed or changed in the latest delivery."""
    df = Inputs(spark, data_dir).read("spot_deliveries")
    previous, latest = get_last_two_deliveries(df)
    return changes.delivery_diff(
        filter_by_delivery(df, previous), filter_by_delivery(df, latest)
    )


def spend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in reported monthly spend between consecutive spot deliveries."""
    inputs = Inputs(spark, data_dir)
    return changes.compute_spend_restatement(
        inputs.all_spots, _list_delivery_dates(inputs)
    )


def spot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each spot's date, cost and impressions."""
    inputs = Inputs(spark, data_dir)
    history = changes.spot_history(inputs.all_spots, _list_delivery_dates(inputs))
    return Warehouse.temporary(spark).table("spot_history").replace(history)


def master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the master with its sources to find spend inflated by duplicate attribution ids."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_master(
        inputs.legacy, inputs.spots, inputs.counted_master
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spots without attribution, attribution without a spot, and ids that cause fan-out."""
    return reconciliation.check_attribution_coverage(
        *Inputs(spark, data_dir).spots_and_attribution
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airings logged by both agencies and therefore double-counted in the master."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_feed_overlap(inputs.legacy, inputs.spots)


def dimension_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that each dimension join silently drops or duplicates."""
    return reconciliation.dimension_match_audit(Inputs(spark, data_dir))


def _list_delivery_dates(inputs: Inputs) -> list[dt.date]:
    return [
        delivery.date for delivery in list_deliveries(inputs.read("spot_deliveries"))
    ]
