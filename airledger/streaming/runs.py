"""Shared streaming utilities: run folders and idempotent micro-batch writes.

After a crash, Spark replays the last micro-batch. Each table commits the batch id atomically with
that batch's rows, so a replayed batch can be detected and skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airledger.operators.joins import null_safe_anti_join
from airledger.session import clone_session
from airledger.storage.scratch import make_scratch_path
from airledger.storage.tables import VersionedTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 4

# Maximum batch size, in rows, for broadcasting its keys as 8-byte hashes.
MAX_BROADCAST_KEYS = 2_000_000


class StreamRun:
    """Manages the folder holding a streaming job's checkpoint, state tables and ``result``.

    Given a trigger interval such as ``"5 minutes"``, the job keeps running and polls at that rate.
    Without one, it processes the available data and stops, which suits scheduled runs. The job's
    streams should be read through ``spark``, an isolated clone of the caller's session.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = clone_session(spark)
        self.folder = str(folder).rstrip("/")
        self.every = every
        self.result = self.table("result")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "StreamRun":
        """Create a new run in the cluster's shared scratch space."""
        return cls(spark, make_scratch_path(spark, "stream"))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_by)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = f"{self.folder}/checkpoint"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def start_with_small_state(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a small aggregation with few shuffle partitions, as each needs a state store."""
        self.spark.conf.set(_SHUFFLE_PARTITIONS, _SMALL_STATE_PARTITIONS)
        return self.start(writer)


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch for the duration of the context to avoid recomputing it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def append_batch_idempotent(
    table: VersionedTable, batch_id: int, df: DataFrame
) -> DataFrame:
    """Append a batch unless it is already committed, and return its stored rows."""
    if not _is_batch_committed(table, batch_id):
        table.append(df, batch_id=batch_id)
    return table.last_written()


def append_deduplicated(
    table: VersionedTable, batch_id: int, df: DataFrame
) -> DataFrame:
    """Append the distinct rows not seen in earlier batches to ``table``, and return them.

    Deduplicating in the state store either needs a watermark, which drops late rows, or has
    unbounded state. A partitioned table avoids both, as a batch reads only its own partitions.
    """
    new_rows = df.distinct()
    if table.exists():
        new_rows = null_safe_anti_join(
            new_rows, read_candidate_rows(table, df, df.columns), df.columns
        )
    return append_batch_idempotent(table, batch_id, new_rows)


def merge_batch_idempotent(
    table: VersionedTable,
    batch_id: int,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch into a small aggregate table, and return the updated table.

    ``aggregate`` takes rows in the table's schema and must handle both totals and new increments.
    """
    if _is_batch_committed(table, batch_id):
        return table.read()
    if table.exists():
        df = df.unionByName(table.read())
    return table.replace(aggregate(df), batch_id=batch_id)


def upsert_batch_idempotent(
    table: VersionedTable, batch_id: int, increments: DataFrame, key: Sequence[str]
) -> None:
    """Add a batch's increments to the running totals per ``key``, upserting only affected keys."""
    if _is_batch_committed(table, batch_id):
        return
    totals = sum_columns(*(name for name in increments.columns if name not in key))
    changes = (
        increments.groupBy(*key).agg(*totals).withColumn("is_changed", F.lit(True))
    )
    if table.exists():
        changes = changes.unionByName(
            read_candidate_rows(table, changes, key), allowMissingColumns=True
        )
        changes = changes.groupBy(*key).agg(
            *totals, F.max("is_changed").alias("is_changed")
        )
    table.upsert(
        changes.filter("is_changed").drop("is_changed"), key, batch_id=batch_id
    )


def read_candidate_rows(
    table: VersionedTable, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read a superset of the stored rows that share a ``key`` with ``batch``.

    The scan is pruned to the batch's partitions. Unless the batch is large, a broadcast semi join
    on key hashes also filters it, so later shuffles scale with the batch rather than the table.
    """
    partition_aggs = (F.collect_set(column) for column in table.partition_by)
    row_count, *partition_values = batch.select(F.count("*"), *partition_aggs).first()
    candidates = table.read()
    for column, values in zip(table.partition_by, partition_values):
        candidates = candidates.filter(F.col(column).isin(values))
    if row_count > MAX_BROADCAST_KEYS:
        return candidates
    key_hashes = F.broadcast(batch.select(F.xxhash64(*key).alias("_hash")))
    return candidates.join(key_hashes, F.xxhash64(*key) == F.col("_hash"), "left_semi")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def _is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    last_batch_id = table.labels().get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(f"{table.path} is ahead of the stream's checkpoint")
    return last_batch_id == batch_id
