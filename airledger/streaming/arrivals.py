"""Ingest spot files as they arrive in a watched folder."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.layouts import SPOT_FIELDS
from airledger.operators.conform import cast_fields
from airledger.sources.csv_files import FAULT_COLUMNS, row_schema, split_sizes
from airledger.sources.csv_splits import MAX_RECORD_BYTES
from airledger.sources.deliveries import delivery_date
from airledger.storage.files import FileSystemClient
from airledger.streaming.folder_source import DeliveredFiles
from airledger.streaming.runs import StreamRun

_UNDATED = "undated"
_FAULTS = "faults"


def start_ingest(
    watched_folder: str, run: StreamRun, max_record_bytes: int = MAX_RECORD_BYTES
) -> StreamingQuery:
    """Ingest raw records exactly once, with a partition per delivery and one for undated files.

    Files must be moved into the folder atomically. A header that does not match the declared schema
    fails the stream instead of being misread. ``read_ingest_errors`` lists unreadable input.
    """
    spark, journal = run.spark, f"{run.folder}/files"
    spark.dataSource.register(DeliveredFiles)
    raw_stream = (
        spark.readStream.format(DeliveredFiles.name())
        .schema(row_schema(SPOT_FIELDS))
        .load(
            folder=FileSystemClient(spark, watched_folder).qualified(watched_folder),
            journal=FileSystemClient(spark, journal).qualified(journal),
            split_bytes=split_sizes(spark)[1],
            record_bytes=max_record_bytes,
        )
    )
    error_partition = F.when(F.col("reason").isNotNull(), _FAULTS)
    partition = F.coalesce(
        error_partition, delivery_date().cast("string"), F.lit(_UNDATED)
    )
    writer = raw_stream.withColumn("delivery", partition).writeStream.format("parquet")
    return run.start(
        writer.option("path", _get_records_path(run)).partitionBy("delivery")
    )


def read_ingested_spots(run: StreamRun) -> DataFrame:
    """Read all ingested spots with typed columns, plus ``file_name`` and ``delivery_date``."""
    records = _read_raw_records(run).filter(F.col("delivery") != _FAULTS)
    date = F.expr("try_cast(delivery AS date) AS delivery_date")
    return cast_fields(records.select(*SPOT_FIELDS, "file_name", date), SPOT_FIELDS)


def read_ingest_errors(run: StreamRun) -> DataFrame:
    """Read the errors recorded for malformed lines and corrupt archives during ingestion."""
    return (
        _read_raw_records(run)
        .filter(F.col("delivery") == _FAULTS)
        .select(*FAULT_COLUMNS)
    )


def read_current_snapshot(run: StreamRun) -> DataFrame:
    """Read the records with the latest delivery date, regardless of file arrival order."""
    spots = read_ingested_spots(run)
    return spots.filter(
        F.col("delivery_date") == F.lit(_get_latest_delivery_date(spots))
    )


def get_file_statuses(run: StreamRun) -> DataFrame:
    """Return each ingested file's row count, spend and status (current, superseded or undated)."""
    spots = read_ingested_spots(run)
    status = (
        F.when(F.col("delivery_date").isNull(), _UNDATED)
        .when(
            F.col("delivery_date") == F.lit(_get_latest_delivery_date(spots)), "current"
        )
        .otherwise("superseded")
    )
    return (
        spots.groupBy("file_name", "delivery_date")
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(spot_rate) AS spend"))
        .withColumn("status", status)
    )


def _read_raw_records(run: StreamRun) -> DataFrame:
    reader = run.spark.read.schema(f"{row_schema(SPOT_FIELDS)}, delivery string")
    return reader.parquet(_get_records_path(run))


def _get_records_path(run: StreamRun) -> str:
    return f"{run.folder}/records"


def _get_latest_delivery_date(spots: DataFrame) -> dt.date | None:
    return spots.agg(F.max("delivery_date")).first()[0]
