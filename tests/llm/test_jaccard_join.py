import random
from collections import defaultdict
from itertools import combinations

import pytest

from airledger.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from airledger.llm.queries import near_duplicate_classes
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    tokenize_words,
)
from tests.support import sort_nulls_first, to_sorted_tuples


def shingles(text):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
    )


def links(sets):
    inverted_index = defaultdict(list)
    for idx, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(idx)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]


def find_matches_brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    for a, b in links(sets):
        for idx in (merged := components[a] | components[b]):
            components[idx] = merged
    component_ids = [
        min({rows[idx][0] for idx in members} - {None}, default=None)
        for members in components
    ]
    return sort_nulls_first(
        zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids)
    )


def make_near_duplicate_chains():
    """Generate chains of small edits, with many pairs just above or below the Jaccard threshold."""
    rng, texts = random.Random(4), []
    for seed in range(12):
        variants = [
            generate_text(
                seed, rng.choice([8, 30, 70, 120]), rng.choice([3, 5_000])
            ).split()
        ]
        for _ in range(25):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(1, 9)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_similarity_classes_match_brute_force_across_shards(corpus, monkeypatch):
    monkeypatch.setattr("airledger.llm.shingles._SHARD_POSTINGS", 12_000)
    monkeypatch.setattr("airledger.llm.jaccard_join._SETS_PER_BLOCK", 3)
    monkeypatch.setattr("airledger.llm.jaccard_join._LINKS_PER_TASK", 100)
    boundary_rows = [
        (500, "a b c d e f g"),
        (501, "A b c d e f g h"),
        (502, "a b c d e f"),
        (503, "ONE"),
    ]
    rows = [
        *make_near_duplicate_chains(),
        *boundary_rows,
        *make_edge_case_rows(),
        (None, "one"),
        (504, ""),
    ]
    classes = similarity_classes(corpus(rows))
    assert to_sorted_tuples(
        classes, "doc_id", "n_shingles", "component_id"
    ) == find_matches_brute_force(rows)


def test_similar_pairs_match_brute_force_with_salting(corpus, as_if_large):
    first_id_by_set = {
        shingles(text): doc_id
        for doc_id, text in reversed(make_near_duplicate_chains())
    }
    sets = list(first_id_by_set)
    ids = list(first_id_by_set.values())
    expected = [
        (sorted([ids[a], ids[b]]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in links(sets)
    ]
    assert to_sorted_tuples(
        similar_pairs(corpus(make_near_duplicate_chains()))
    ) == sorted(expected)


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(corpus, monkeypatch):
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    words = generate_text(1, 150).split()
    rows = [
        (k, " ".join([*words[: k % 150], f"edit{k}", *words[k % 150 :]]))
        for k in range(600)
    ]
    assert set(
        to_sorted_tuples(similarity_classes(corpus(rows)), "component_id", "class_size")
    ) == {(0, 600)}
    assert sum(candidate_counts) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_class_and_preserves_columns(corpus):
    text = generate_text(1, 80)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    docs = corpus(rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [rows[1], *rows[4:]]


def test_handles_empty_input_and_rejects_invalid_threshold(corpus):
    assert drop_near_duplicates(corpus([])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        similarity_classes(corpus([]), threshold=0)


def test_query_matches_brute_force_on_sample(spark, sample):
    classes = to_sorted_tuples(
        near_duplicate_classes(spark, sample), "doc_id", "n_shingles", "component_id"
    )
    assert classes == find_matches_brute_force(
        read_sample_rows("documents", "doc_id", "text")
    )
