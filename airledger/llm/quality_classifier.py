"""Text quality classifier trained with positive-unlabelled (PU) learning.

Training minimises the non-negative PU risk of Kiryo et al. (2017), with the class prior estimated
by the best-bin method of Garg et al. (2021). Each text maps to one cell in a fixed grid of binned,
language-neutral features. Spark aggregates document counts per cell. These are sufficient
statistics for the risk, so the fit uses the whole corpus at a cost independent of corpus size.
"""

import math
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    split_batches,
    byte_mask,
    segment_ids,
    run_starts,
    split_words,
    segment_sums,
    text_bytes,
)
from airledger.llm.shingles import shingle_sets
from airledger.operators.joins import salted_join
from airledger.storage.scratch import materialize_to_parquet

# Upper bin edges for each feature. The resulting grid has 230,400 cells.
BIN_EDGES = {
    "words": (8, 50),
    "word_length": (3, 4.5, 8, 12),
    "short_word_share": (0.05, 0.2, 0.6),
    "capital_share": (0.1, 0.3, 0.6),
    "digit_share": (0.3,),
    "symbols_per_word": (0.1, 0.25, 0.6, 1.5),
    "stops_per_word": (0.01, 0.4),
    "stutter_share": (0.05, 0.2, 0.5),
    "repeated_pair_share": (0.3, 0.6, 0.85),
    "broken_line_share": (0.3,),
}
_BIN_COUNTS = tuple(len(edges) + 1 for edges in BIN_EDGES.values())
_SYMBOLS = b"!#$%&*+<=>@[\\]^_`{|}~"

_STEPS = 600
_LEARNING_RATE = 0.05


class QualityModel(NamedTuple):
    prior: float
    """Estimated fraction of high-quality documents in the unlabelled data."""
    weights: np.ndarray
    """The bias term, followed by one weight per bin of each feature."""

    def score(self, cell: Column) -> Column:
        """Return a score between 0 and 1, where 0.5 or more indicates high quality."""
        logit, offset = F.lit(self.weights[0]), 1
        for feature_index, n_bins in enumerate(_BIN_COUNTS):
            bin_index = (
                F.floor(cell / math.prod(_BIN_COUNTS[feature_index + 1 :])) % n_bins
            )
            logit += F.lit(self.weights[offset : offset + n_bins].tolist())[bin_index]
            offset += n_bins
        return 1 / (1 + F.exp(-logit))


def score_quality(docs: DataFrame, positive_ids: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and ``positive_ids``, and return ``doc_id`` and ``score`` per row.

    Scores depend only on the text, so identical texts score the same. Null text is treated as
    empty. Every row is an unlabelled example, including duplicates and rows with a null id.
    Positive ids are deduplicated, and null or unmatched ones are ignored. If there are no
    positive examples, every score is 0.5.
    """
    cells = _materialize_cells(docs)
    return cells.select(
        "doc_id", _fit(cells, positive_ids).score(F.col("cell")).alias("score")
    )


def train_classifier(docs: DataFrame, positive_ids: DataFrame) -> QualityModel:
    """Train the same model as ``score_quality`` and return it for use on other datasets."""
    return _fit(_materialize_cells(docs), positive_ids)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter ``docs`` to rows scoring at least 0.5, keeping all columns. Requires no shuffle."""
    return _with_cells(docs).filter(model.score(F.col("cell")) >= 0.5).select("doc.*")


def fit_counts(
    cells: np.ndarray, unlabelled: np.ndarray, folds: np.ndarray
) -> QualityModel:
    """Fit a model on per-cell counts of all documents and of two random ``folds`` of positives."""
    positives = folds.sum(axis=0)
    if not positives.any():
        return QualityModel(1.0, np.zeros(1 + sum(_BIN_COUNTS)))
    offsets = np.cumsum([1, *_BIN_COUNTS[:-1]])
    features = np.column_stack(
        [
            np.zeros_like(cells),
            np.transpose(np.unravel_index(cells, _BIN_COUNTS)) + offsets,
        ]
    )
    splits = (
        [folds, folds[::-1]] if folds.any(axis=1).all() else [(positives, positives)]
    )
    prior = float(
        np.mean([_estimate_prior(features, unlabelled, *split) for split in splits])
    )
    pos_mass = prior * positives / positives.sum()
    neg_mass = unlabelled / unlabelled.sum() - pos_mass

    def loss_gradient(scores: np.ndarray) -> np.ndarray:
        """Return the sigmoid loss gradient. Clamp negative-class risk at 0 to limit overfitting."""
        return (neg_mass * (neg_mass @ scores > 0) - pos_mass) * scores * (1 - scores)

    return QualityModel(
        prior, _optimize_adam(features, loss_gradient, penalty=0.05 / positives.sum())
    )


def _estimate_prior(
    features: np.ndarray, unlabelled: np.ndarray, train: np.ndarray, test: np.ndarray
) -> float:
    """Estimate the class prior as the minimum unlabelled-to-positive mass ratio in top cells."""
    unlabelled_mass = unlabelled / unlabelled.sum()
    pos_mass = train / train.sum()

    def loss_gradient(scores: np.ndarray) -> np.ndarray:
        """Return the logistic loss gradient for classifying positive versus unlabelled text."""
        return unlabelled_mass * scores - pos_mass * (1 - scores)

    weights = _optimize_adam(features, loss_gradient, penalty=1 / train.sum())
    order = np.argsort(-weights[features].sum(axis=1), kind="stable")
    unlabelled_tail = np.cumsum(unlabelled_mass[order])
    pos_tail = np.cumsum(test[order]) / test.sum()
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum())) for counts in (unlabelled, test)
    )
    best_index = np.argmax(pos_tail / (unlabelled_tail + error_bound))
    return min(unlabelled_tail[best_index] / pos_tail[best_index], 1.0)


def _optimize_adam(
    features: np.ndarray, loss_gradient: Callable, penalty: float
) -> np.ndarray:
    """Fit an additive model with Adam. ``loss_gradient`` is with respect to each cell's logit."""
    weights, moment1, moment2 = np.zeros((3, 1 + sum(_BIN_COUNTS)))
    for step in range(1, _STEPS + 1):
        cell_grads = loss_gradient(1 / (1 + np.exp(-weights[features].sum(axis=1))))
        grad = np.bincount(
            features.ravel(), np.repeat(cell_grads, features.shape[1]), len(weights)
        )
        grad[1:] += penalty * weights[1:]
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _materialize_cells(docs: DataFrame) -> DataFrame:
    cells = _with_cells(docs.select("doc_id", "text"))
    return materialize_to_parquet(
        cells.selectExpr("bigint(doc.doc_id) AS doc_id", "cell"), "quality-cells"
    )


def _with_cells(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add the feature grid ``cell`` for its text."""

    def add_cell_column(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc": batch["doc"], "cell": _assign_cells(batch["text"])}
        )

    df = docs.select(F.struct("*").alias("doc"))
    schema = df.selectExpr("doc", "0L AS cell").schema
    return df.mapInArrow(
        lambda batches: map(add_cell_column, split_batches(batches)), schema
    )


def _fit(cells: DataFrame, positive_ids: DataFrame) -> QualityModel:
    folds_df = positive_ids.selectExpr(
        "bigint(doc_id) AS doc_id", "pmod(hash(doc_id), 2) AS half"
    )
    counts = (
        salted_join(cells, folds_df.distinct(), ["doc_id"], "left", spread_left="cell")
        .groupBy("cell")
        .agg(F.count("*"), F.expr("count_if(half = 0)"), F.expr("count_if(half = 1)"))
        .toArrow()
    )
    cell_ids, unlabelled, *folds = (
        column.to_numpy() for column in counts.sort_by("cell").columns
    )
    return fit_counts(cell_ids, unlabelled, np.array(folds))


def _assign_cells(texts: pa.Array) -> np.ndarray:
    features = _extract_text_features(texts)
    bins = [np.searchsorted(edges, features[name]) for name, edges in BIN_EDGES.items()]
    return np.ravel_multi_index(bins, _BIN_COUNTS)


def _extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    (data, bounds), words = text_bytes(texts), split_words(texts)
    lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    n_words = np.diff(words.bounds)
    word_bytes = segment_sums(lengths, words.bounds)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(word_bytes, 1)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, byte_values)), bounds)
        )

    is_consecutive_repeat = ~run_starts(words.codes, segment_ids(words.bounds))
    return {
        "words": n_words,
        "word_length": word_bytes * per_word,
        "short_word_share": segment_sums(lengths <= 3, words.bounds) * per_word,
        "capital_share": count_bytes(string.ascii_uppercase.encode()) * per_byte,
        "digit_share": count_bytes(string.digits.encode()) * per_byte,
        "symbols_per_word": count_bytes(_SYMBOLS) * per_word,
        "stops_per_word": count_bytes(b".?") * per_word,
        "stutter_share": segment_sums(is_consecutive_repeat, words.bounds) * per_word,
        "repeated_pair_share": (n_words - 1 - shingle_sets(words, 2).sizes) * per_word,
        "broken_line_share": count_bytes(b"\n") * per_word,
    }
