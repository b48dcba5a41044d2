"""Lift, audience and outlier predictions for the typed spots of a delivery.

Spots are split by airing date. Labelled spots before the cutoff form the ``train`` split, the only
one used for fitting. Labelled spots on or after it form ``test``, and the rest form ``score``.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.models.effects import (
    FeatureSpec,
    with_predicted_mean,
    with_predicted_probability,
)
from airledger.plans.feed import with_attribution_summary
from airledger.reports.response import with_vendor_lift
from airledger.storage.scratch import checkpointed

TEST_START_DATE = dt.date(2018, 1, 1)

LIFT_FEATURES = FeatureSpec(
    ("uniform_network", "daypart", "spotlength", "creative_title_uniform")
)
OUTLIER_FEATURES = FeatureSpec(("live_telecast", "wdytya_premiere", "daypart", "c_b_s"))
AUDIENCE_FEATURES = FeatureSpec(("uniform_network", "daypart", "c_b_s"))

_IS_TRAINING = "split_name = 'train'"

# Below this fraction of the typical response rate, errors are absolute rather than relative.
_LINEAR_BELOW = 0.5

# A spot's audience columns, in fallback order.
_AUDIENCE_COLUMNS = (
    "imps_000",
    "imps_000_best_available",
    "imps_000_live_sd",
    "adj_impressions",
)
AUDIENCE = f"coalesce({', '.join(f'if({a} > 0, double({a}), NULL)' for a in _AUDIENCE_COLUMNS)})"


def predict_lift(
    spots: DataFrame, attribution: DataFrame, cutoff: dt.date = TEST_START_DATE
) -> DataFrame:
    """Predict each spot's lift as its audience times a response rate fitted on its features.

    The label is the vendor's mean lift over rows flagged as non-outliers. The rate is fitted on an
    asinh scale, which is log-like for typical rates but also supports zero and negative values.
    Missing audiences are imputed with the geometric mean of the training split.
    """
    spots_with_lift = with_vendor_lift(spots, attribution.filter("outlier = 'N'"))
    labelled = _with_split(
        spots_with_lift.withColumnRenamed("vendor_lift", "lift"), "lift", cutoff
    )
    output_columns = ("line_id", "split_name", "lift")
    df = checkpointed(
        labelled.selectExpr(
            *output_columns, f"{AUDIENCE} audience", *LIFT_FEATURES.levels
        )
    )
    [typical_audience] = (
        df.filter(_IS_TRAINING).selectExpr("exp(avg(ln(audience)))").first()
    )
    df = df.fillna({"audience": typical_audience or 1.0})
    train_df = df.filter(_IS_TRAINING)
    [typical_rate] = train_df.selectExpr("exp(avg(ln(abs(lift) / audience)))").first()
    scale_expr = f"{_LINEAR_BELOW * (typical_rate or 1.0)}D * audience"
    scored = with_predicted_mean(
        df,
        "rate",
        train_df,
        f"asinh(lift / ({scale_expr}))",
        LIFT_FEATURES,
        prior_rows=3,
    )
    prediction_expr = f"greatest({scale_expr} * sinh(rate), 0) AS predicted_lift"
    return scored.selectExpr(*output_columns, prediction_expr)


def predict_outliers(
    spots: DataFrame, attribution: DataFrame, cutoff: dt.date = TEST_START_DATE
) -> DataFrame:
    """Predict the probability of a vendor outlier flag for each spot, using only spot features."""
    outlier_flag = F.expr("bool_or(outlier = 'Y') FILTER (WHERE outlier IN ('Y', 'N'))")
    labelled = with_attribution_summary(spots, attribution, is_outlier=outlier_flag)
    output_columns = ("line_id", "split_name", "is_outlier")
    df = _with_split(labelled, "is_outlier", cutoff).select(
        *output_columns, *OUTLIER_FEATURES.levels
    )
    df = checkpointed(df)
    train_df = df.filter(_IS_TRAINING)
    scored = with_predicted_probability(
        df, "outlier_score", train_df, "is_outlier", OUTLIER_FEATURES
    )
    return scored.select(*output_columns, "outlier_score")


def forecast_audience(spots: DataFrame, cutoff: dt.date = TEST_START_DATE) -> DataFrame:
    """Forecast each booked spot's audience as booked impressions times a fitted delivery ratio."""
    booked = spots.filter("imps_000 > 0").withColumns(
        {
            "booked_imps": F.col("imps_000"),
            "actual_imps": F.expr(
                "if(imps_000_actual_c3 > 0, imps_000_actual_c3, NULL)"
            ),
        }
    )
    output_columns = ("line_id", "split_name", "booked_imps", "actual_imps")
    df = _with_split(booked, "actual_imps", cutoff).select(
        *output_columns, *AUDIENCE_FEATURES.levels
    )
    log_ratio_expr = "ln(double(actual_imps) / double(booked_imps))"
    train_df = df.filter(_IS_TRAINING)
    scored = with_predicted_mean(
        df, "log_index", train_df, log_ratio_expr, AUDIENCE_FEATURES, prior_rows=0.5
    )
    return scored.selectExpr(
        *output_columns, "booked_imps * exp(coalesce(log_index, 0)) AS predicted_imps"
    )


def _with_split(spots: DataFrame, label_column: str, cutoff: dt.date) -> DataFrame:
    return spots.withColumn(
        "split_name",
        F.expr(
            f"CASE WHEN {label_column} IS NULL OR calendar_spotdate IS NULL THEN 'score' "
            f"WHEN calendar_spotdate < DATE '{cutoff}' THEN 'train' ELSE 'test' END"
        ),
    )
