"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.batches import BATCH_BYTES
from airledger.session import clone_session

# Composite key that identifies documents even with null or reused IDs. Duplicate rows share a key.
DOCUMENT_KEY = ("doc_id", "text_hash")

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def join_document_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results_df`` on ``DOCUMENT_KEY``.

    Document columns are nested in a ``doc`` struct to avoid name collisions. Unmatched rows have
    nulls in the result columns.
    """
    join_condition = (
        "doc.doc_id <=> doc_id AND xxhash64(coalesce(doc.text, '')) = text_hash"
    )
    nested_df = docs.select(F.struct("*").alias("doc"))
    return nested_df.join(results_df, F.expr(join_condition), "left").drop(
        *DOCUMENT_KEY
    )


def with_small_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a cloned session that sends small Arrow batches to Python.

    The default 64 MB batches use several hundred megabytes of off-heap memory per executor. If the
    session already sets a batch size, ``df`` is returned unchanged.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES, None) is not None:
        return df
    session = clone_session(df.sparkSession)
    # The last row can push a batch over the limit. Leave headroom so tasks need not split it again.
    session.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES * 15 // 16)
    # A union runs in the session of its first input. That input is empty, so Catalyst prunes it.
    return session.createDataFrame([], df.schema).limit(0).union(df)


def in_stable_order(df: DataFrame) -> DataFrame:
    """Make row order, and therefore batch contents, deterministic across task retries.

    Required when a row's routing depends on the other rows in its batch, since an executor failure
    could otherwise drop rows. File scans have a fixed order, but shuffled rows arrive in fetch order.
    """
    is_shuffled = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(F.xxhash64(*df.columns)) if is_shuffled else df


def text_size(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_fold(fold_count: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % fold_count`` equals ``fold``; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of a completed phase's shuffle files so they do not accumulate on disk.

    Spark retains them until their plan is garbage collected, by default for up to 30 minutes.
    """
    # Run a trivial query so Spark's listeners release their reference to the previous query plan.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()
