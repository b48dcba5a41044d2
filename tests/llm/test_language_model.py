import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from airledger.llm.batches import stable_argsort
from airledger.llm.hash_arrays import HashArrays
from airledger.llm.language_model import (
    estimate_discounts,
    load_model,
    score_texts,
    train_model,
)
from airledger.llm.queries import language_model_scores
from airledger.llm.shards import Shards
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    tokenize_words,
)
from tests.support import sort_nulls_first, to_sorted_tuples


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for context_len in reversed(range(order)):
            counts_of_counts = Counter(counts.values())
            self.discounts[context_len] = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context)][min(n, 3)]
                    for n in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = ["<BEGIN>"] * (self.order - 1) + tokenize_words(text) + ["<END>"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram) - 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert estimate_discounts([5, 0, 1, 0]).tolist() == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize("least", [0, 2**64 - 50])
def test_stable_argsort_orders_values_differing_only_in_low_bits(least):
    values = least + np.random.default_rng(0).integers(0, 50, 1_000, np.uint64)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert len(stable_argsort(values[:0])) == 0


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(
        [generate_text(k, 60, 12) for k in range(9)], order=3
    )
    for context in [("ba", "de"), ("<BEGIN>", "<BEGIN>"), ("unseen", "fi")]:
        tokens = [*model.followers[()], "unseen"]
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 512), (2, 2), (4, 512)])
def test_scores_match_reference_model_across_shards(
    corpus, monkeypatch, order, fan_out
):
    monkeypatch.setattr("airledger.llm.language_model._SHARD_BYTES", 65_000)
    monkeypatch.setattr("airledger.llm.shards.MAX_FAN_OUT", fan_out)
    train_rows = [
        *make_edge_case_rows(),
        *((k, generate_text(k, 80, 9)) for k in range(30)),
    ]
    rows = [*train_rows, (100, generate_text(100, 50, 9)), (101, "words never seen")]
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    model = train_model(corpus(train_rows), order)
    scores = to_sorted_tuples(score_texts(corpus(rows), model), "doc_id", "score")
    expected = sort_nulls_first(
        (doc_id, reference.score(text)) for doc_id, text in rows
    )
    assert scores == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


def test_compacting_shards_limits_file_count_and_preserves_scores(
    corpus, monkeypatch, tmp_path
):
    monkeypatch.setattr("airledger.llm.language_model._SHARD_BYTES", 700)
    monkeypatch.setattr("airledger.llm.hash_arrays._MOST_MAPPED_FILES", 3)
    train_rows = [(k, generate_text(k, 80, 9)) for k in range(30)]
    rows = [*train_rows, (100, generate_text(100, 50, 12)), (101, None)]
    model = train_model(corpus(train_rows), folder=str(tmp_path))
    assert (
        model.vocabulary.shards.count > 3 == len(list((tmp_path / "order-3").iterdir()))
    )
    assert not list(tmp_path.glob("draft*"))
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order=3)
    expected = [(doc_id, pytest.approx(reference.score(text))) for doc_id, text in rows]
    assert (
        to_sorted_tuples(score_texts(corpus(rows), model), "doc_id", "score")
        == expected
    )


def test_compaction_handles_uneven_and_empty_shards(tmp_path_factory):
    shards = Shards(4)
    hashes = np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64)
    sharded = HashArrays(str(tmp_path_factory.mktemp("shards")), shards, width=2)
    compacted = HashArrays(
        str(tmp_path_factory.mktemp("volumes")), shards, width=2, span=4
    )
    expected = np.zeros((2, len(hashes)), np.int64)
    for shard, size in ((0, 200), (2, 70_000), (3, 1)):
        indices = np.flatnonzero(shards.of(hashes) == shard)[:size]
        expected[:, indices] = np.arange(1, size + 1) ** np.array([[1], [2]])
        sharded.write(hashes[indices], expected[:, indices])
    compacted.bind(0, sharded)
    assert np.array_equal(compacted.look_up(hashes), expected)


def test_train_model_handles_empty_input_and_rejects_existing_model_dir(
    corpus, tmp_path
):
    model = train_model(corpus([]), folder=str(tmp_path))
    assert to_sorted_tuples(score_texts(corpus([(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(corpus([]), model).count() == 0
    with pytest.raises(FileExistsError):
        train_model(corpus([]), folder=str(tmp_path))


def test_loaded_model_scores_match_trained_model(spark, corpus, tmp_path):
    docs = corpus([(k, generate_text(k, 30, 9)) for k in range(5)])
    model_dir = f"{tmp_path}/my model"
    trained = train_model(docs, folder=model_dir)
    loaded = load_model(spark, model_dir)
    assert to_sorted_tuples(score_texts(docs, loaded)) == to_sorted_tuples(
        score_texts(docs, trained)
    )


def test_hash_arrays_are_memory_mapped_and_missing_dir_raises(tmp_path):
    hashes = np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    arrays = HashArrays(str(tmp_path), Shards(1), width=1)
    arrays.write(hashes[:4_000], [np.arange(1, 4_001)])
    assert arrays.look_up(hashes)[0].tolist() == [*range(1, 4_001), *[0] * 1_000]
    assert not arrays.volume(0).keys.flags.writeable
    with pytest.raises(FileNotFoundError):
        HashArrays(str(tmp_path / "elsewhere"), Shards(1), width=1).look_up(hashes)


def test_query_excludes_held_out_documents_from_training(spark, sample):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    train_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    }
    reference = ReferenceKneserNeyModel(train_texts.values(), order=3)
    counts = Counter(
        token
        for text in train_texts.values()
        for token in [*tokenize_words(text), "<END>"]
    )
    total = counts.total()
    rows = language_model_scores(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [
            counts[token] for token in [*tokenize_words(texts[row.doc_id]), "<END>"]
        ]
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
        )
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]))
