"""SparkSession builders and performance tuning. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Recording the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Whole-stage codegen over 60 columns emits one huge method, which is JIT-compiled late, or
    # never above 8000 bytes. Such stages run up to 3x faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # Turns the missing-value check into one set lookup per column instead of nine comparisons.
    "spark.sql.optimizer.inSetConversionThreshold": "8",
}

# Settings for long-running wide-row writes in externally created sessions. These jobs run long
# enough to benefit from late JIT compilation, so whole-stage codegen is skipped only for stages
# that would never be compiled.
_WIDE_ROW_SPARK_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.optimizer.inSetConversionThreshold": "8",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("airledger")
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` so that config and temp view changes do not affect the original session."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def build_wide_row_session(spark: SparkSession) -> SparkSession:
    """Return a clone of ``spark`` tuned for writing full feed and master tables."""
    session = clone_session(spark)
    for key, value in _WIDE_ROW_SPARK_CONF.items():
        session.conf.set(key, value)
    return session


def build_local_session(cores: int, driver_memory: str = "8g") -> SparkSession:
    """Get or create a local session with minimal logging for development and tests."""
    spark = build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            # GC throughput matters more than pause times for batch jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
