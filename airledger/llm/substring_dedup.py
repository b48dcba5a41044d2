"""Deduplicate passages using content-defined chunking with a gear rolling hash.

A chunk boundary is placed at each word start that has the minimum gear hash in a sliding window of
``window`` word starts. Boundaries depend only on nearby bytes, so an insertion shifts only the
adjacent ones. Unlike mask-based chunking, this also limits each chunk to ``window`` words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import (
    WHITE_SPACE,
    sizes_to_bounds,
    slice_bytes,
    hash_rows,
    hash_strings,
    split_batches,
    byte_mask,
    lists_by_row,
    segment_ids,
    run_starts,
    segment_sums,
    text_bytes,
)
from airledger.llm.frames import (
    DOCUMENT_KEY,
    in_stable_order,
    select_keyed_texts,
    join_document_results,
)

# A gear hash shifts by one bit per byte, so a 16-bit hash depends on the last 16 bytes.
_GEAR_TABLE = hash_rows([np.arange(256)]).astype(np.uint16)
# UTF-8 lead bytes of Chinese and Japanese characters, each of which counts as a word.
_IDEOGRAPH_LEAD_BYTES = bytes(range(0xE3, 0xEA))


class Chunks(NamedTuple):
    contents: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    """Chunk offsets per text: text ``i`` consists of chunks ``bounds[i]:bounds[i + 1]``."""


def remove_duplicate_chunks(
    docs: DataFrame, window: int = 10, min_words: int = 24
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_spans`` and ``removed_chars`` per row.

    A chunk is a duplicate if its digest occurs earlier, ordered by ``doc_id`` and then position.
    Runs of duplicates with at least ``min_words`` words are removed, which preserves the first
    occurrence of a passage and short common phrases. Later occurrences of at least
    ``min_words + 2 * window + 7`` words (51 by default) are always detected, though a few words
    remain at either end. Span offsets are in code points, end exclusive.

    Null and empty texts are returned unchanged. Null ids sort last, and texts that share an id are
    ordered by hash. Duplicate rows are treated as one document and all get the same result.
    """
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "place"
    digest_window = Window.partitionBy("digest", "seen").orderBy(*sort_keys)
    duplicates = (
        _compute_chunk_digests(select_keyed_texts(docs), window)
        .withColumn("rank", F.rank().over(digest_window))
        .filter("seen OR rank > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("place").alias("repeats"))
    )
    joined = join_document_results(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), duplicates
    )
    return (
        joined.select("doc.*", "repeats")
        .mapInArrow(
            lambda batches: (
                _remove_duplicate_spans(batch, window, min_words)
                for batch in split_batches(batches)
            ),
            "doc_id long, text string, removed_spans array<struct<start: long, end: long>>",
        )
        .withColumn(
            "removed_chars",
            F.expr("aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start)"),
        )
    )


def chunk_texts(texts: pa.Array, window: int) -> Chunks:
    """Split each text into content-defined chunks that concatenate back to the original."""
    data, bounds = text_bytes(texts)
    is_space = byte_mask(data, WHITE_SPACE)
    is_word_start = np.append(byte_mask(data, _IDEOGRAPH_LEAD_BYTES), True)
    is_word_start[1:-1] |= is_space[:-1] & ~is_space[1:]
    is_word_start[bounds] = True
    offsets = np.flatnonzero(is_word_start)
    word_bounds = np.searchsorted(offsets, bounds)
    text_ids = segment_ids(word_bounds)

    hashes = _gear_hashes(data)[offsets[:-1] - 1].astype(np.int64)
    # Hashes that include bytes from the previous text must not determine a chunk boundary.
    hashes[offsets[:-1] - bounds[text_ids] < 16] = 2**16
    # Make a text's start the minimum of any window spanning two texts, to chunk them independently.
    hashes[run_starts(text_ids)] = -1
    window_min = (hashes << 40) | np.arange(len(hashes))
    for _ in range(window - 1):
        window_min = np.minimum(window_min[:-1], window_min[1:])
    is_cut = np.zeros(len(offsets), bool)
    is_cut[window_min & (2**40 - 1)] = is_cut[word_bounds] = True
    cuts = np.flatnonzero(is_cut)
    return Chunks(
        slice_bytes(data, offsets[cuts]),
        np.diff(cuts),
        np.searchsorted(cuts, word_bounds),
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window each pass."""
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _compute_chunk_digests(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per chunk, flagging duplicates within the same batch as ``seen``.

    Flagged rows get a salted digest to avoid skew, so the task for a frequent chunk receives only
    one row per batch.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch = batch.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
            doc_ids = batch["doc_id"]
            dedup_key = doc_ids.fill_null(0), doc_ids.is_null(), batch["text_hash"]
            batch = batch.filter(run_starts(*map(np.asarray, dedup_key)))
            chunks = chunk_texts(batch["text"], window)
            text_ids = segment_ids(chunks.bounds)
            digests = hash_strings(chunks.contents)
            positions = (np.arange(len(text_ids)) - chunks.bounds[text_ids]).astype(
                np.int32
            )
            seen = np.ones(len(text_ids), bool)
            seen[np.unique(digests, return_index=True)[1]] = False
            salts = hash_rows(
                [np.asarray(batch[name].fill_null(0)) for name in DOCUMENT_KEY]
            )
            digests[seen] = salts[text_ids[seen]] + (positions[seen] // 64).astype(
                np.uint64
            )
            keys = batch.select(DOCUMENT_KEY).take(text_ids)
            columns = [*keys.columns, positions, digests.view(np.int64), seen]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "place", "digest", "seen"])

    return in_stable_order(texts).mapInArrow(
        hash_chunks, "doc_id long, text_hash long, place int, digest long, seen boolean"
    )


def _remove_duplicate_spans(
    batch: pa.RecordBatch, window: int, min_words: int
) -> pa.RecordBatch:
    chunks = chunk_texts(batch["text"], window)
    text_ids = segment_ids(chunks.bounds)
    counts = pc.list_value_length(batch["repeats"]).fill_null(0).to_numpy()
    is_duplicate = np.zeros(len(text_ids), bool)
    is_duplicate[
        np.repeat(chunks.bounds[:-1], counts) + batch["repeats"].flatten().to_numpy()
    ] = True
    runs = np.append(np.flatnonzero(run_starts(text_ids, is_duplicate)), len(text_ids))
    drop_mask = is_duplicate[runs[:-1]] & (
        segment_sums(chunks.words, runs) >= min_words
    )

    contents = chunks.contents.view(pa.large_string())
    char_offsets = sizes_to_bounds(pc.utf8_length(contents).to_numpy())
    rows = text_ids[runs[:-1][drop_mask]]
    endpoints = [
        char_offsets[edge[drop_mask]] - char_offsets[chunks.bounds[rows]]
        for edge in (runs[:-1], runs[1:])
    ]
    spans = lists_by_row(
        rows, pa.StructArray.from_arrays(endpoints, ["start", "end"]), len(batch)
    )

    keep_mask = ~np.repeat(drop_mask, np.diff(runs))
    retained_chunks = lists_by_row(
        text_ids[keep_mask], contents.filter(keep_mask).cast(pa.string()), len(batch)
    )
    texts = pc.if_else(
        batch["text"].is_null(), None, pc.binary_join(retained_chunks, "")
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "text": texts, "removed_spans": spans}
    )
