"""Cluster programs into segments with similar media buying characteristics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import safe_divide, total
from airledger.plans.feed import build_weighted_lift
from airledger.storage.scratch import checkpointed

PROGRAM_KEY = ("uniform_network", "property")
FEATURES = ("log_audience", "log_cpm", "log_response")

# Features with a standard deviation below this are constant up to rounding error.
_MIN_SPREAD = 1e-12


def program_profiles(spots: DataFrame, attribution: DataFrame) -> DataFrame:
    """Compute the log of each program's mean audience, CPM and response rate."""
    impressions = total("imps_000")
    return (
        build_weighted_lift(spots, attribution, "lift_total > 0")
        .filter("spot_rate > 0 AND imps_000 > 0")
        .dropna(subset=list(PROGRAM_KEY))
        .groupBy(*PROGRAM_KEY)
        .agg(
            F.ln(safe_divide(impressions, F.sum("copies"))).alias("log_audience"),
            F.ln(safe_divide(total("spot_rate"), impressions)).alias("log_cpm"),
            F.ln(safe_divide(F.sum("lift_total"), impressions)).alias("log_response"),
        )
    )


def program_segments(
    spots: DataFrame, attribution: DataFrame, segment_count: int = 6
) -> DataFrame:
    """Assign each program profile a ``segment`` using k-means on standardized features."""
    programs = checkpointed(program_profiles(spots, attribution))
    feature_stats = programs.select(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    )
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats.first())
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled_cols:
        return programs.withColumn("segment", F.lit(0))
    features_df = programs.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(k=segment_count, predictionCol="segment", seed=1, tol=0.01).fit(
        features_df
    )
    return model.transform(features_df).drop("features")
