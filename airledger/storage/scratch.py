"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only a local session may run without one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="airledger-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, truncating their lineage.

    Use this in iterative algorithms. A checkpoint retains Spark's size estimate, whose digit count
    doubles with every self-join until planning stalls. A Parquet scan uses the actual file sizes.
    """
    folder = make_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
