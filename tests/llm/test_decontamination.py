import hashlib
from collections import defaultdict

import pytest

from airledger.llm.decontamination import drop_contaminated, find_contamination
from airledger.llm.queries import benchmark_contamination
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    tokenize_words,
)
from tests.support import sort_nulls_first, to_sorted_tuples

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def decontaminate_brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_contamination_matches_brute_force_across_block_sizes(
    corpus, frame, block_bytes
):
    item_words = generate_text(1, 25).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (20, " ".join(item_words[5:16])),
        (3, "ONE!"),
        (4, "two words"),
        (5, None),
        (6, "?!"),
        (None, "nameless item of five words"),
        (7, "go " * 12),
        (8, generate_text(8, 60, 2)),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(2, 9)} {', '.join(item_words).upper()}."),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
        (4, "Two_words, a nameless item of five words; two"),
        *((k, generate_text(k, 200, 2)) for k in range(10, 20)),
    ]
    result = find_contamination(
        corpus(rows), frame(ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    assert to_sorted_tuples(result) == sort_nulls_first(
        decontaminate_brute_force(rows, items)
    )


def test_ngrams_do_not_cross_document_boundaries(frame):
    docs = frame("doc_id long, text string", [(1, "a b c d"), (2, "e f g h")]).coalesce(
        1
    )
    result = find_contamination(
        docs, frame(ITEMS_SCHEMA, [(1, "a b c d e"), (2, "d e f g")])
    )
    assert to_sorted_tuples(result, "hit_words") == [([],), ([],)]


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(corpus, frame):
    docs = corpus([(1, "a leaked answer"), (2, "clean"), (3, None)])
    clean_docs = drop_contaminated(docs, frame(ITEMS_SCHEMA, [(1, "Leaked answer")]))
    assert clean_docs.columns == docs.columns
    assert to_sorted_tuples(clean_docs, "doc_id", "text") == [(2, "clean"), (3, None)]
    assert drop_contaminated(docs, frame(ITEMS_SCHEMA, [])).count() == 3
    assert drop_contaminated(corpus([]), frame(ITEMS_SCHEMA, [(1, "a")])).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    matches = decontaminate_brute_force(
        read_sample_rows("documents", "doc_id", "text"),
        read_sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (i, n, len(hits), len(ids), hash_ids(ids), bool(hits))
        for i, n, hits, ids in matches
    ]
    assert to_sorted_tuples(benchmark_contamination(spark, sample)) == sort_nulls_first(
        expected
    )
    assert any(row[-1] for row in expected)
