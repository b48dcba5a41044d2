import numpy as np
import pytest

from airledger.llm.quality_classifier import (
    drop_low_quality,
    fit_counts,
    score_quality,
    train_classifier,
)
from airledger.llm.queries import quality_scores
from tests.llm.support import make_edge_case_rows, generate_text, read_sample_rows
from tests.support import sort_nulls_first, get_sample_dir, to_sorted_tuples


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_estimates_positive_class_prior(share):
    multinomial = np.random.default_rng(1).multinomial
    positive_probs = np.array([0.5, 0.3, 0.2, 0, 0])
    negative_probs = np.array([0, 0, 0.05, 0.45, 0.5])
    unlabelled = multinomial(
        100_000, share * positive_probs + (1 - share) * negative_probs
    )
    model = fit_counts(
        np.array([0, 1, 100, 5_000, 90_000]),
        unlabelled,
        multinomial(5_000, positive_probs, size=2),
    )
    assert model.prior == pytest.approx(share, abs=0.03)


@pytest.mark.parametrize("wanted", [0, 1])
def test_drop_low_quality_keeps_documents_matching_trusted_style(corpus, frame, wanted):
    rows = [
        (k, generate_text(k, 60).upper() if k % 2 else generate_text(k, 60))
        for k in range(200)
    ]
    docs = corpus(rows)
    trusted = frame("doc_id long", [(k,) for k in range(wanted, 60, 2)])
    filtered_docs = drop_low_quality(docs, train_classifier(docs, trusted))
    assert filtered_docs.columns == docs.columns
    assert to_sorted_tuples(filtered_docs, "doc_id", "text") == rows[wanted::2]


def test_score_quality_handles_edge_case_rows_and_labels(corpus, frame):
    trusted = frame("doc_id long", [(9007,), (9007,), (None,), (123,)])
    scores = to_sorted_tuples(score_quality(corpus(make_edge_case_rows()), trusted))
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in sort_nulls_first(make_edge_case_rows())
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


def test_scores_are_neutral_without_trusted_documents(corpus, frame):
    empty_trusted = frame("doc_id long", [])
    assert to_sorted_tuples(
        score_quality(corpus([(1, "a"), (2, None)]), empty_trusted)
    ) == [(1, 0.5), (2, 0.5)]
    assert score_quality(corpus([]), empty_trusted).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_recall_meets_threshold_for_both_classes(spark, scale):
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale=scale))
    held_out = quality_scores(spark, get_sample_dir(scale)).filter("held_out").collect()
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        is_correct = [
            row.predicted == label
            for row in held_out
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
