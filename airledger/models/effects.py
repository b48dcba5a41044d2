"""Additive models over categorical features that scale to any row count and cardinality.

Training rows with identical features are aggregated into one weighted example before fitting, and
feature hashing avoids collecting a vocabulary. L2 regularization shrinks every effect towards zero,
so rare or unseen categories fall back to the overall mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.sql_text import literal, quoted
from airledger.storage.scratch import checkpointed

_HASH_BUCKETS = 2**15
_FIT_OPTIONS = {"weightCol": "weight", "standardization": False, "tol": 1e-5}

# Matches a run of letters, splitting at camelCase boundaries.
_WORD = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns of a model.

    ``levels`` lists categorical columns, with one feature per trimmed, lowercased value. ``texts``
    lists free-text columns, with one feature per word.
    """

    levels: Sequence[str]
    texts: Sequence[str] = ()

    def tokens(self) -> str:
        """Return a SQL expression for the array of a row's category and word tokens."""
        category_exprs = (
            f"concat_ws('=', {literal(name)}, lower(trim(string({quoted(name)}))))"
            for name in self.levels
        )
        word_exprs = (
            f"array_distinct(regexp_extract_all(coalesce({quoted(name)}, ''), {literal(_WORD)}, 0))"
            for name in self.texts
        )
        parts = [f"array({', '.join(category_exprs)})", *word_exprs]
        return f"concat({', '.join(parts)}) AS tokens"


class _TrainingSet(NamedTuple):
    """Weighted training examples with their total weight, label mean and standard deviation."""

    rows: DataFrame
    weight: float | None
    mean: float | None
    spread: float


def with_predicted_mean(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    target: str,
    features: FeatureSpec,
    prior_rows: float,
) -> DataFrame:
    """Add ``output_col``, the mean of the SQL expression ``target`` predicted by ridge regression.

    A category that appears in ``prior_rows`` training rows has its effect shrunk by half.
    Predictions are null if ``train_df`` is empty.
    """
    examples = _build_training_set(train_df, target, features)
    if not examples.spread:
        return df.withColumn(output_col, F.lit(examples.mean).cast("double"))
    # Spark divides the penalty by the label standard deviation, and the loss by the total weight.
    reg_param = prior_rows * examples.spread / examples.weight
    model = LinearRegression(regParam=reg_param, **_FIT_OPTIONS).fit(examples.rows)
    scored = model.transform(_hash_features(df.selectExpr("*", features.tokens())))
    return scored.drop("tokens", "features").withColumnRenamed("prediction", output_col)


def with_predicted_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    event: str,
    features: FeatureSpec,
) -> DataFrame:
    """Add ``output_col``, the predicted probability of the SQL condition ``event``.

    Fits a logistic regression on ``train_df``, assuming log-odds effects of about 1 in magnitude.
    """
    examples = _build_training_set(train_df, f"double({event})", features)
    if not examples.spread:
        return df.withColumn(
            output_col, F.lit(0.5 if examples.mean is None else examples.mean)
        )
    binary_examples = examples.rows.selectExpr(
        "features",
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)",
    ).filter("weight > 0")
    model = LogisticRegression(regParam=1 / examples.weight, **_FIT_OPTIONS).fit(
        binary_examples
    )
    # Send only the coefficients to tasks. The model's training summary references the SparkSession,
    # which cannot be serialized once any of its queries has used an Observation.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(),
        inputCol="features",
        outputCol="_effects",
    )
    scored = scaler.transform(_hash_features(df.selectExpr("*", features.tokens())))
    dot_product = F.aggregate(
        F.unwrap_udt("_effects")["values"], F.lit(0.0), lambda acc, x: acc + x
    )
    return scored.select(
        *df.columns,
        (1 / (1 + F.exp(-(dot_product + model.intercept)))).alias(output_col),
    )


def _build_training_set(
    train_df: DataFrame, target: str, features: FeatureSpec
) -> _TrainingSet:
    # Aggregate both before and after tokenization, since many texts produce the same tokens.
    aggregated = (
        train_df.groupBy(*features.levels, *features.texts)
        .agg(
            F.expr(f"sum({target}) AS total"),
            F.expr(f"double(count({target})) AS weight"),
        )
        .filter("weight > 0")
        .groupBy(F.expr(features.tokens()))
        .agg(
            F.expr("sum(total) / sum(weight) AS label"), F.expr("sum(weight) AS weight")
        )
    )
    examples = checkpointed(_hash_features(aggregated).drop("tokens"))
    mean = "sum(weight * label) / sum(weight)"
    variance = f"sum(weight * label * label) / sum(weight) - pow({mean}, 2)"
    stddev = f"if(max(label) - min(label) > 1e-9, sqrt(greatest({variance}, 0)), 0)"
    return _TrainingSet(
        examples, *examples.selectExpr("sum(weight)", mean, stddev).first()
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(df)
