"""Backfill job that runs the quality-gated load for every delivery in date order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.warehouse import Warehouse
from airledger.plans.inputs import Inputs
from airledger.quality.gate import DEFAULT_BOUNDS, GateBounds, gate_checks
from airledger.sources.deliveries import Delivery, list_deliveries

JOURNAL_SCHEMA = (
    "delivery_date date, approved boolean, loaded_delivery date, row_count bigint, "
    "attributed_rows bigint, spend decimal(25,5)"
)


def replay_deliveries(
    inputs: Inputs, warehouse: Warehouse, bounds: GateBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Process spot deliveries in order and return a journal of master table metrics after each.

    Approved deliveries are loaded with the latest attribution as of their date. Rejected
    deliveries, and those that arrive after a newer one was loaded, are not loaded. Deliveries
    already in the journal are skipped, so an interrupted replay resumes where it stopped. A
    delivery is reprocessed if it or its attribution has new rows, or an earlier one was reloaded.
    """
    journal = warehouse.table("replay_journal")
    initial_master_version = warehouse.master.versions.latest()
    processed = journal.labels().get("turns", {})
    for delivery in list_deliveries(inputs.read("spot_deliveries")):
        date, attribution = delivery.date.isoformat(), inputs.attribution_as_of(
            delivery.date
        )
        fingerprints = [delivery.fingerprint, attribution and attribution.fingerprint]
        if processed.get(date) != fingerprints:
            journal_df = _replay_delivery(inputs, warehouse, delivery, bounds)
            if journal.exists():
                journal_df = (
                    journal.read()
                    .filter(f"delivery_date <> DATE '{date}'")
                    .union(journal_df)
                )
            if warehouse.master.versions.latest() != initial_master_version:
                processed = {
                    day: hashes for day, hashes in processed.items() if day < date
                }
            processed[date] = fingerprints
            journal.replace(journal_df, turns=processed)
    return (
        journal.read()
        if processed
        else inputs.spark.createDataFrame([], JOURNAL_SCHEMA)
    )


def _replay_delivery(
    inputs: Inputs, warehouse: Warehouse, delivery: Delivery, bounds: GateBounds
) -> DataFrame:
    checks = gate_checks(inputs.spots_of(delivery), bounds).collect()
    approved = all(check.passed for check in checks)
    if approved and delivery.date >= (warehouse.loaded_delivery() or delivery.date):
        warehouse.load_feed(inputs.feed_as_of(delivery), delivery.date)
    master_df = warehouse.resume(inputs.legacy)
    return master_df.select(
        F.lit(delivery.date).alias("delivery_date"),
        F.lit(approved).alias("approved"),
        F.lit(warehouse.loaded_delivery()).cast("date").alias("loaded_delivery"),
        F.expr("count(*) AS row_count"),
        F.expr("count(lift_total) AS attributed_rows"),
        F.expr("sum(net_rate) AS spend"),
    )
