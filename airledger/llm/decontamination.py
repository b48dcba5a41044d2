"""Benchmark contamination detection using a prefix-filtered containment join.

A benchmark window can only match where all of its shingles match. With shingles ordered by corpus
frequency, the prefix filter therefore needs only the rarest shingle, which is used as the join key.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airledger.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    split_ranges_by_size,
    hash_rows,
    split_batches,
    lists_by_row,
    segment_ids,
    lookup_indices,
    expand_ranges,
    split_words,
)
from airledger.llm.frames import text_size
from airledger.storage.scratch import materialize_to_parquet

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched positions (``hit_words``) and ``item_ids`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole
    item if it is shorter. A word is a hit if it falls within any occurrence of a window.

    The corpus is never shuffled. The benchmark is broadcast in blocks of about ``block_bytes`` of
    text. Each block requires two corpus scans: one for shingle frequencies and one for the join.

    Null and empty texts have no words in either input. Items with a null ID produce hits but are
    omitted from ``item_ids``, which is deduplicated. Duplicate documents and documents with a null
    ID are preserved.
    """
    marked_df = _mark_contamination(
        docs.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    return marked_df.select("doc.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` hits, keeping all columns."""
    marked_df = _mark_contamination(docs, benchmark, window_words, block_bytes)
    return marked_df.filter("size(hit_words) = 0").select("doc.*")


def _mark_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    items_df = benchmark.select("item_id", "text").distinct()
    block_count = max(math.ceil(text_size(items_df) / block_bytes), 1)
    marked_df = docs.select(
        F.struct("*").alias("doc"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit_words"),
        F.array()
        .cast(ArrayType(items_df.schema["item_id"].dataType))
        .alias("item_ids"),
    )
    for block_id in range(block_count):
        block_df = items_df.filter(
            f"pmod(hash(item_id, text), {block_count}) = {block_id}"
        )
        index = WindowIndex(block_df.toArrow(), width)
        index.choose_prefixes(_shingle_frequencies(docs, index))
        # Materialize earlier results so workers hold only one block in memory at a time.
        marked_df = _mark_block_hits(
            (
                materialize_to_parquet(marked_df, "contamination")
                if block_id
                else marked_df
            ),
            index,
        )
    return marked_df


class WindowIndex:
    """Index of the distinct windows in a block of benchmark items, stored as rows of word IDs."""

    def __init__(self, items: pa.Table, width: int):
        words = split_words(items["text"].combine_chunks(), SEPARATORS)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.distinct

        item_lengths = np.diff(words.bounds)
        window_counts = np.where(
            item_lengths > 0, np.maximum(item_lengths - width + 1, 1), 0
        )
        item_indices = segment_ids(sizes_to_bounds(window_counts))
        starts = expand_ranges(words.bounds[:-1], window_counts)
        padded_codes = np.append(words.codes, np.full(width, -1, np.int32))
        window_codes = padded_codes[starts[:, None] + np.arange(width)]
        window_codes[np.arange(width) >= item_lengths[item_indices, None]] = -1
        self.windows, window_ids = np.unique(window_codes, axis=0, return_inverse=True)
        self.lengths = (self.windows >= 0).sum(axis=1)
        self.items = item_indices[np.argsort(window_ids)]
        self.item_bounds = sizes_to_bounds(np.bincount(window_ids))

        self.shingle_widths = np.unique(
            np.minimum(self.lengths, _SHINGLE_WORDS)
        ).tolist()
        self.shingles = np.unique(
            np.concatenate(
                [
                    np.zeros(0, np.uint64),
                    *(hashes for _, _, hashes in self._window_shingles()),
                ]
            )
        )

    def choose_prefixes(self, frequencies: np.ndarray) -> None:
        """Index each window by its rarest shingle and record that shingle's offset."""
        min_frequencies = np.full(len(self.windows), np.inf)
        prefix_ids, self.prefix_offsets = np.zeros((2, len(self.windows)), np.int32)
        for window_ids, offset, hashes in self._window_shingles():
            shingle_ids = np.searchsorted(self.shingles, hashes)
            is_rarer = frequencies[shingle_ids] < min_frequencies[window_ids]
            window_ids = window_ids[is_rarer]
            shingle_ids = shingle_ids[is_rarer]
            min_frequencies[window_ids], prefix_ids[window_ids] = (
                frequencies[shingle_ids],
                shingle_ids,
            )
            self.prefix_offsets[window_ids] = offset
        self.by_prefix = np.argsort(prefix_ids)
        self.prefix_bounds = sizes_to_bounds(
            np.bincount(prefix_ids, minlength=len(self.shingles))
        )

    def numbered(self, words: TokenizedTexts) -> np.ndarray:
        """Encode words as benchmark vocabulary IDs, using -1 for out-of-vocabulary words."""
        return lookup_indices(words.distinct, self.vocabulary)[words.codes]

    def shingles_in(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of the benchmark shingles found in ``word_ids``."""
        in_vocabulary = np.append(word_ids >= 0, np.zeros(_SHINGLE_WORDS, bool))
        for width in self.shingle_widths:
            shifted_masks = [
                in_vocabulary[offset : offset + len(word_ids)]
                for offset in range(width)
            ]
            positions = np.flatnonzero(np.logical_and.reduce(shifted_masks))
            hashes = hash_rows(
                [word_ids[positions + offset] for offset in range(width)]
            )
            shingle_ids = lookup_indices(hashes, self.shingles)
            yield positions[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of the windows that match in full."""
        word_ids = self.numbered(words)
        row_indices = segment_ids(words.bounds)
        for positions, shingle_ids in self.shingles_in(word_ids):
            posting_starts = self.prefix_bounds[shingle_ids]
            candidate_counts = np.diff(self.prefix_bounds)[shingle_ids]
            for low, high in split_ranges_by_size(
                candidate_counts, _CANDIDATE_BATCH_SIZE
            ):
                window_ids = self.by_prefix[
                    expand_ranges(posting_starts[low:high], candidate_counts[low:high])
                ]
                prefix_positions = np.repeat(
                    positions[low:high], candidate_counts[low:high]
                )
                starts = prefix_positions - self.prefix_offsets[window_ids]
                candidate_rows = row_indices[prefix_positions]
                # Length and positional filter: the window must fit within the document.
                in_bounds = starts >= words.bounds[candidate_rows]
                in_bounds &= (
                    starts + self.lengths[window_ids]
                    <= words.bounds[candidate_rows + 1]
                )
                yield self._verified(word_ids, starts[in_bounds], window_ids[in_bounds])

    def _verified(
        self, word_ids: np.ndarray, starts: np.ndarray, window_ids: np.ndarray
    ):
        for offset, column in enumerate(self.windows.T):
            expected_ids = column[window_ids]
            is_match = (expected_ids < 0) | (
                word_ids.take(starts + offset, mode="clip") == expected_ids
            )
            starts = starts[is_match]
            window_ids = window_ids[is_match]
        return starts, window_ids

    def _window_shingles(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        for width in self.shingle_widths:
            matches_width = np.minimum(self.lengths, _SHINGLE_WORDS) == width
            for offset in range(self.windows.shape[1] - width + 1):
                window_ids = np.flatnonzero(
                    matches_width & (self.lengths >= offset + width)
                )
                yield window_ids, offset, hash_rows(
                    self.windows[window_ids, offset : offset + width].T
                )


def _shingle_frequencies(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """Count the corpus occurrences of each shingle in the benchmark block."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.shingles), np.int64)
        for batch in split_batches(batches):
            word_ids = index.numbered(split_words(batch["text"], SEPARATORS))
            for _, shingle_ids in index.shingles_in(word_ids):
                counts += np.bincount(shingle_ids, minlength=len(counts))
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_shingles, "shingle long, times long"
    )
    totals = (
        partial_counts_df.groupBy("shingle")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    frequencies = np.zeros(len(index.shingles), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["times"].to_numpy()
    return frequencies


def _mark_block_hits(marked_df: DataFrame, index: WindowIndex) -> DataFrame:
    """Merge the hits from one benchmark block with those from earlier blocks."""

    def find_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], SEPARATORS)
        row_indices = segment_ids(words.bounds)
        item_count = np.int64(max(len(index.item_ids), 1))
        is_hit = np.zeros(len(row_indices), bool)
        row_item_keys = np.zeros(0, np.int64)
        for starts, window_ids in index.occurrences(words):
            is_hit[expand_ranges(starts, index.lengths[window_ids])] = True
            matched_rows, window_ids = np.unique(
                np.stack([row_indices[starts], window_ids]), axis=1
            )
            items_per_window = np.diff(index.item_bounds)[window_ids]
            item_indices = index.items[
                expand_ranges(index.item_bounds[window_ids], items_per_window)
            ]
            row_item_keys = np.union1d(
                row_item_keys,
                np.repeat(matched_rows, items_per_window) * item_count + item_indices,
            )
        positions = np.flatnonzero(is_hit)
        item_ids = index.item_ids.take(row_item_keys % item_count)
        result_columns = {
            "n_words": np.diff(words.bounds),
            "new_words": lists_by_row(
                row_indices[positions],
                pa.array(positions - words.bounds[row_indices[positions]]),
                len(batch),
            ),
            "new_ids": lists_by_row(row_item_keys // item_count, item_ids, len(batch)),
        }
        return pa.record_batch(
            {name: batch[name] for name in input_columns} | result_columns
        )

    input_columns = marked_df.columns
    schema = marked_df.selectExpr(
        "*", "hit_words AS new_words", "item_ids AS new_ids"
    ).schema
    return marked_df.mapInArrow(
        lambda batches: map(find_hits, split_batches(batches)), schema
    ).selectExpr(
        "doc",
        "n_words",
        "sort_array(array_union(hit_words, new_words)) AS hit_words",
        "sort_array(array_compact(array_union(item_ids, new_ids))) AS item_ids",
    )
