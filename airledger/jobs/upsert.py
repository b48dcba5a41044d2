"""Upsert deliveries into a table that holds the latest version of every spot ever delivered."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.values import is_present
from airledger.jobs.warehouse import Warehouse
from airledger.operators.conform import cast_fields
from airledger.sources.deliveries import filter_by_delivery, list_deliveries

TRACKED_FIELDS = (
    "network",
    "calendar_spotdate",
    "imps_000",
    "imps_000_actual_c3",
    "spot_rate",
)

_TABLE = "latest_spots"


def upsert_deliveries(spot_deliveries_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each delivery that is new or has new rows, and return the resulting table."""
    table = warehouse.table(_TABLE)
    applied = table.labels().get("deliveries", {})
    for delivery in list_deliveries(spot_deliveries_df):
        if applied.get(delivery.date.isoformat()) != delivery.fingerprint:
            delivery_df = filter_by_delivery(spot_deliveries_df, delivery)
            apply_delivery(delivery_df, delivery.date, warehouse, delivery.fingerprint)
    if table.exists():
        return table.read()
    return _merge_versions(
        _as_versions(filter_by_delivery(spot_deliveries_df, None)),
        dt.date.min.isoformat(),
    )


def apply_delivery(
    delivery_df: DataFrame,
    date: dt.date,
    warehouse: Warehouse,
    fingerprint: int | None = None,
) -> None:
    """Upsert one delivery's dated rows into the table and quarantine those without an id.

    The merge keeps a minimum and a maximum per id, so it is idempotent and independent of the
    order in which deliveries are applied.
    """
    table = warehouse.table(_TABLE)
    applied = table.labels().get("deliveries", {}) | {date.isoformat(): fingerprint}
    versions_df = _as_versions(delivery_df)
    if table.exists():
        versions_df = versions_df.unionByName(table.read().drop("withdrawn"))
    missing_id_df = delivery_df.filter(f"NOT {is_present('omd_id')}")
    warehouse.findings(date, "spots_without_id").replace(missing_id_df)
    table.replace(_merge_versions(versions_df, newest=max(applied)), deliveries=applied)


def _as_versions(delivery_df: DataFrame) -> DataFrame:
    projected_df = delivery_df.selectExpr(
        "omd_id",
        "delivery_date AS first_delivery",
        "delivery_date AS last_delivery",
        "line_id",
        *TRACKED_FIELDS,
    )
    return cast_fields(projected_df.filter(is_present("omd_id")), TRACKED_FIELDS)


def _merge_versions(versions_df: DataFrame, newest: str) -> DataFrame:
    latest_version = F.max(F.struct("last_delivery", "line_id", *TRACKED_FIELDS))
    return (
        versions_df.groupBy("omd_id")
        .agg(
            F.min("first_delivery").alias("first_delivery"),
            latest_version.alias("latest"),
        )
        .selectExpr(
            "omd_id",
            "first_delivery",
            "latest.*",
            f"latest.last_delivery < DATE '{newest}' AS withdrawn",
        )
    )
