"""PII detection and masking using weak supervision, with no Python on the executors.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts the candidates across
the corpus by votes, kind and length bucket, which gives at most 20,412 combinations. From those
counts, expectation-maximisation estimates each labeler's accuracy (Dawid and Skene, 1979), and
its soft labels train a logistic span classifier, which is applied as a single SQL expression.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import let, select_texts
from airledger.llm.pii_labelers import KINDS, LABELERS, candidates, prefix_scan

VOTERS = ("validation", *(labeler.name for labeler in LABELERS))

# The assumed accuracy of a labeler's unverified votes, and the prior's pseudo-count.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_LENGTH_EDGES = (8, 16, 32)
_TOLERANCE = 1e-7
_MAX_STEPS = 100_000


class SpanClassifier(NamedTuple):
    reliabilities: dict[str, float]
    """Each labeler's estimated accuracy, excluding abstentions."""
    weights: np.ndarray
    """Weights for each voter's positive and negative vote, then each kind and length bucket."""

    def accepts(self, candidate: Column) -> Column:
        weights = F.lit(self.weights.tolist())
        margin = F.aggregate(
            _feature_indices(candidate), F.lit(0.0), lambda acc, i: acc + weights[i]
        )
        return margin > 0

    def spans(self, text: Column) -> Column:
        """Return the spans that are valid or accepted, sorted by kind and then start offset."""

        def with_sort_key(span: Column) -> Column:
            rank = F.array_position(F.lit(list(KINDS)), span["kind"])
            return F.struct(rank, span.dropFields("votes").alias("span"))

        pii_spans = F.filter(
            candidates(text), lambda span: span["is_valid"] | self.accepts(span)
        )
        return F.sort_array(F.transform(pii_spans, with_sort_key))["span"]


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on all candidate spans in ``docs``. If there are none, labelers get equal weights."""
    candidates_df = select_texts(docs).select(
        F.explode(candidates(F.col("text"))).alias("span")
    )
    feature_counts = sorted(
        candidates_df.groupBy(_feature_indices(F.col("span"))).count().collect()
    )
    features = np.zeros(
        (len(feature_counts), 2 * len(VOTERS) + len(KINDS) + len(_LENGTH_EDGES) + 1)
    )
    for row, (indices, _) in zip(features, feature_counts):
        row[indices] = 1
    counts = np.array([count for _, count in feature_counts], float)
    votes = features[:, : len(VOTERS)] - features[:, len(VOTERS) : 2 * len(VOTERS)]

    reliabilities = estimate_reliabilities(votes, counts)
    log_odds = np.log(reliabilities / (1 - reliabilities))
    # Candidates with no positive vote are labeled as non-PII.
    labels = np.where((votes > 0).any(axis=1), _sigmoid(votes @ log_odds), 0)
    prior_weights = np.array(
        [*log_odds, *-log_odds, *[-0.5] * len(KINDS), *[0] * (len(_LENGTH_EDGES) + 1)]
    )
    weights = _fit_logistic(features, labels, counts, prior_weights)
    return SpanClassifier(dict(zip(VOTERS, reliabilities.tolist())), weights)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``is_valid``).

    Valid spans are e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers; they are always returned. The classifier, by default trained on
    ``docs``, adds local phone numbers, other identifying numbers, secrets and names. It excludes
    candidates with a zero margin, and bare digit sequences that fail the Luhn check and have no
    preceding context keyword. Offsets are in code points, end exclusive, and spans may overlap.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved.
    """
    spans = (classifier or train_span_classifier(docs)).spans(F.col("text"))
    # Emit the spans from a generator so they are evaluated once, not per downstream reference.
    return select_texts(docs).select("doc_id", F.explode(F.array(spans)).alias("spans"))


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask with the kind of the earliest span. Null texts stay
    null, and all rows and other columns are preserved.
    """
    spans = (classifier or train_span_classifier(docs)).spans(F.col("text"))
    return docs.withColumn(
        "text", let(spans, lambda pii_spans: _mask_spans(F.col("text"), pii_spans))
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from rows of ``votes`` (1, -1 or 0) and their ``counts``.

    Assumes labelers make independent errors and do no worse than chance. A vote that overlaps no
    other cannot be verified and is assigned the prior accuracy. The prior's weight thus grows with
    the corpus, so a few lost conflicts do not zero out a labeler that mostly votes alone.
    """
    has_overlap = (votes != 0).sum(axis=1) > 1
    solo_counts = counts[~has_overlap] @ (votes[~has_overlap] != 0)
    overlap_counts = _PRIOR_VOTES + counts[has_overlap] @ (votes[has_overlap] != 0)
    accuracy = _accuracy_from_agreement(votes[has_overlap], counts[has_overlap])
    return (overlap_counts * accuracy + solo_counts * _PRIOR_ACCURACY) / (
        overlap_counts + solo_counts
    )


def _accuracy_from_agreement(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracy by expectation-maximisation over rows with multiple votes."""
    total_votes = _PRIOR_VOTES + counts @ (votes != 0)
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        pii_probs = _sigmoid(votes @ np.log(accuracy / (1 - accuracy)))[:, None]
        correct_votes = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimate = np.maximum(
            (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes, 0.5
        )
        if np.abs(estimate - accuracy).max() < _TOLERANCE:
            return estimate
        accuracy = estimate
    raise ArithmeticError("The labelers' reliabilities did not settle")


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
):
    """Fit logistic regression by damped Newton steps, L2-regularised towards ``prior_weights``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        l2_penalty = np.square(weights - prior_weights).sum() / 2
        return counts @ (np.logaddexp(0, margins) - labels * margins) + l2_penalty

    weights = prior_weights
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior_weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights = weights - step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _feature_indices(candidate: Column) -> Column:
    """Return the indices of a candidate's active features in the classifier's weight vector."""
    voter_count = len(VOTERS)
    length = candidate["end"] - candidate["start"]
    vote_indices = F.transform(
        candidate["votes"],
        lambda vote, i: F.when(vote > 0, i).when(vote < 0, voter_count + i),
    )
    kind_index = (
        2 * voter_count
        - 1
        + F.array_position(F.lit(list(KINDS)), candidate["kind"]).cast("int")
    )
    length_index = (
        2 * voter_count
        + len(KINDS)
        + sum((length > edge).cast("int") for edge in _LENGTH_EDGES)
    )
    return F.concat(F.array_compact(vote_indices), F.array(kind_index, length_index))


def _mask_spans(text: Column, spans: Column) -> Column:
    def apply_masks(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, ~span["is_valid"], end, kind)

    spans_by_start = F.sort_array(F.transform(spans, to_sort_key))
    # Slicing a character array is O(length), whereas taking a substring is O(offset).
    masked_text = let(
        F.split(text, ""),
        lambda chars: let(
            spans_by_start,
            lambda sorted_spans: let(
                prefix_scan(sorted_spans["end"], F.greatest),
                lambda max_ends: apply_masks(chars, sorted_spans, max_ends),
            ),
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)
