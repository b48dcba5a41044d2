"""Ingestion entry points that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.sources import deliveries, loading
from airledger.sources.tables import SourceTables
from airledger.storage.scratch import make_scratch_path
from airledger.storage.tables import VersionedTable

_DELIVERY_TABLES = ("spot_deliveries", "attribution_deliveries", "early_delivery_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse early delivery files into typed records by header, quarantining malformed lines."""
    quarantine = VersionedTable(spark, make_scratch_path(spark, "quarantine"))
    return loading.parse_spot_lines(
        _read_early_delivery_lines(spark, data_dir), quarantine
    )


def csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load early delivery files into a new table by position, rejecting files with bad lines."""
    scratch_dir = make_scratch_path(spark, "bulk-load")
    table, quarantine = (
        VersionedTable(spark, f"{scratch_dir}/{name}") for name in ("spots", "refusals")
    )
    return loading.bulk_load(
        _read_early_delivery_lines(spark, data_dir), table, quarantine
    )


def delivery_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered files with their dates, flagging those a refresh would use."""
    tables = SourceTables(spark, data_dir)
    return deliveries.build_delivery_catalog(
        {name: tables.read(name) for name in _DELIVERY_TABLES}
    )


def delivery_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and line counts per delivery, with the date stamp it is published under."""
    return (
        delivery_catalog(spark, data_dir)
        .groupBy("source_table", "delivery_date", "stamp")
        .agg(F.count("*").alias("files"), F.sum("line_count").alias("line_count"))
    )


def _read_early_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).read("early_delivery_lines")
