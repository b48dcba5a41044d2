import random
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.frames import select_keyed_texts
from airledger.llm.queries import repeated_passages
from airledger.llm.substring_dedup import (
    _compute_chunk_digests,
    chunk_texts,
    remove_duplicate_chunks,
)
from tests.llm.support import make_edge_case_rows, generate_text, read_sample_rows
from tests.support import sort_nulls_first, to_sorted_tuples


def chunks_of(*texts):
    chunks = chunk_texts(pa.array(texts, pa.string()), window=10)
    pairs = list(
        zip(map(bytes.decode, chunks.contents.to_pylist()), chunks.words.tolist())
    )
    return [pairs[start:end] for start, end in zip(chunks.bounds, chunks.bounds[1:])]


def deduplicate_sequentially(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        flagged_chunks = []
        for chunk, n_words in chunks_of(text)[0]:
            flagged_chunks.append((chunk in seen, chunk, n_words))
            seen.add(chunk)
        deduped_text, removed_spans, offset = "", [], 0
        for is_duplicate, run in groupby(flagged_chunks, key=lambda item: item[0]):
            _, chunks, n_words = zip(*run)
            passage = "".join(chunks)
            if is_duplicate and sum(n_words) >= 24:
                removed_spans.append({"start": offset, "end": offset + len(passage)})
            else:
                deduped_text += passage
            offset += len(passage)
        yield doc_id, deduped_text, removed_spans, len(text) - len(deduped_text)


@settings(deadline=None)
@given(st.lists(st.text("ab é漢\n", max_size=300), min_size=1, max_size=4))
def test_chunking_is_lossless_and_independent_of_batch(texts):
    for text, chunks in zip(texts, chunks_of(*texts)):
        assert "".join(chunk for chunk, _ in chunks) == text
        assert all(n_words <= 10 for _, n_words in chunks)
        assert chunks == chunks_of(text)[0]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2_000)
    before, after = chunks_of(text, f"{text[:5000]} an insertion {text[5000:]}")
    assert len(set(before) - set(after)) <= 4 < len(before) / 50


def test_detects_51_word_duplicates_and_preserves_first_occurrence(corpus):
    rng, rows = random.Random(0), []
    for k in range(150):
        letters = " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(51))
        passage = generate_text(k, 51) if k % 2 else letters
        rows += [
            (i, f"{generate_text(500 + i, k)}({passage}){generate_text(9000 + i, 30)}")
            for i in (k, 1000 + k)
        ]
    for doc_id, text, removed_chars in to_sorted_tuples(
        remove_duplicate_chunks(corpus(rows)), "doc_id", "text", "removed_chars"
    ):
        assert (removed_chars > 0) == (doc_id >= 1000) == (text != dict(rows)[doc_id])


def test_edge_case_rows_are_unchanged_except_for_duplicate_passages(corpus):
    rows = [row for row in make_edge_case_rows() if row[0] != 9011]
    assert to_sorted_tuples(
        remove_duplicate_chunks(corpus(rows)), "doc_id", "text"
    ) == sort_nulls_first(rows)
    duplicate_rows = [
        (None, generate_text(1, 60)),
        (5, generate_text(1, 60)),
        (6, generate_text(1, 60)),
        (7, "go " * 400),
    ]
    *results, (_, repetitive_text) = to_sorted_tuples(
        remove_duplicate_chunks(corpus(duplicate_rows)), "doc_id", "text"
    )
    assert results == [(None, ""), (5, generate_text(1, 60)), (6, "")]
    assert 0 < len(repetitive_text.split()) < 30
    assert remove_duplicate_chunks(corpus([])).count() == 0


def test_chunk_digests_are_independent_of_fetch_order_on_task_retry(frame, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    duplicate_rows = [(k, generate_text(1, 60)) for k in range(8)]

    def collect_digests(rows):
        shuffled_df = frame("doc_id long, text string", rows).repartition(1, "doc_id")
        return to_sorted_tuples(
            _compute_chunk_digests(select_keyed_texts(shuffled_df), window=10)
        )

    assert collect_digests(duplicate_rows) == collect_digests(duplicate_rows[::-1])


def test_query_matches_sequential_deduplication_in_id_order(spark, sample):
    expected = list(
        deduplicate_sequentially(read_sample_rows("documents", "doc_id", "text"))
    )
    assert to_sorted_tuples(repeated_passages(spark, sample)) == expected
