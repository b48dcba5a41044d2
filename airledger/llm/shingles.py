"""Build hashed word shingle sets for documents and find shingles shared between distinct sets."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    hash_rows,
    split_batches,
    segment_ids,
    expand_ranges,
    run_starts,
    split_words,
    segment_sums,
)
from airledger.llm.frames import DOCUMENT_KEY, in_stable_order, select_keyed_texts
from airledger.llm.shards import (
    BLOCK_SCHEMA,
    Shards,
    read_shard_columns,
    downcast_unsigned,
)

_SHARD_POSTINGS = 1_000_000


class ShingleSets(NamedTuple):
    nodes: np.ndarray
    """Hash of each text's shingle set, so identical sets map to the same node."""
    sizes: np.ndarray
    shingles: np.ndarray
    """Shingles of all sets in ascending order, aligned with the text indices in ``holders``."""
    holders: np.ndarray


def shingle_sets(words: TokenizedTexts, width: int) -> ShingleSets:
    """Compute the distinct shingles of ``width`` words in each text.

    A text shorter than ``width`` yields a single shingle, and an empty text yields none.
    """
    lengths = np.diff(words.bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.zeros(len(words.codes) + width * len(lengths), np.uint64)
    starts = sizes_to_bounds(lengths + width)[:-1]
    padded[expand_ranges(starts, lengths)] = words.hashes()
    window_hashes = hash_rows(
        [padded[i : len(padded) - width + i] for i in range(width)]
    )
    shingles = window_hashes[expand_ranges(starts, counts)]

    order = np.argsort(shingles)
    is_first = run_starts(shingles[order])
    pairs = np.sort(
        (np.cumsum(is_first) - 1) << 32 | segment_ids(sizes_to_bounds(counts))[order]
    )
    pairs = pairs[run_starts(pairs)]
    shingles = shingles[order[is_first]][pairs >> 32]
    text_ids = pairs & 0xFFFFFFFF
    nodes = np.zeros(len(lengths), np.uint64)
    np.add.at(nodes, text_ids, shingles)
    return ShingleSets(
        nodes, np.bincount(text_ids, minlength=len(lengths)), shingles, text_ids
    )


def set_members(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY`` with the ``node`` and ``size`` of its shingle set.

    Empty sets never match, so each document without words gets its own node.
    """

    def assign_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(split_words(batch["text"]), width)
        columns = [
            *batch.select(DOCUMENT_KEY).columns,
            sets.nodes.view(np.int64),
            sets.sizes,
        ]
        return pa.record_batch(columns, [*DOCUMENT_KEY, "node", "size"])

    schema = "doc_id long, text_hash long, node long, size long"
    members = select_keyed_texts(docs).mapInArrow(
        lambda batches: map(assign_nodes, split_batches(batches)), schema
    )
    return members.withColumn(
        "node", F.expr("if(size > 0, node, xxhash64(doc_id, text_hash))")
    )


def shared_shingles(docs: DataFrame, width: int, posting_count: int) -> DataFrame:
    """Return, as ``tokens``, the shingles that each ``node`` shares with at least one other node.

    Shingles unique to one node are dropped because they cannot contribute to an intersection.
    """
    shards = Shards(math.ceil(posting_count / _SHARD_POSTINGS))

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(split_words(batch["text"]), width)
        is_first_copy = np.zeros(len(batch), bool)
        is_first_copy[np.unique(sets.nodes, return_index=True)[1]] = True
        keep_mask = is_first_copy[sets.holders]
        nodes = sets.nodes[sets.holders[keep_mask]]
        shingles = sets.shingles[keep_mask]
        is_first = run_starts(shingles)
        is_shared = ~(is_first & np.roll(is_first, -1))
        # A shingle's shard needs only one posting per batch. Salt the rest to avoid hot-key skew.
        return shards.deal(
            np.where(is_first, shingles, nodes + shingles), [nodes, shingles, is_shared]
        )

    def filter_shared(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (columns := read_shard_columns(blocks)):
            return
        order = np.argsort(columns[1])
        nodes, shingles, is_shared = (column[order] for column in columns)
        is_first = run_starts(shingles)
        bounds = np.append(np.flatnonzero(is_first), len(order))
        match_counts = downcast_unsigned(
            segment_sums(is_shared | (run_starts(nodes) & ~is_first), bounds)
        )
        shared = np.flatnonzero(np.repeat(match_counts, np.diff(bounds)))
        yield shards.deal(
            nodes[shared].astype(np.uint64), [nodes[shared], shingles[shared]]
        )

    def group_by_node(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (columns := read_shard_columns(blocks)):
            return
        order = np.lexsort(columns[::-1])
        order = order[run_starts(*(column[order] for column in columns))]
        nodes, shingles = (column[order].astype(np.int64) for column in columns)
        starts = np.flatnonzero(run_starts(nodes))
        tokens = pa.ListArray.from_arrays(
            np.append(starts, len(nodes)).astype(np.int32), shingles
        )
        yield pa.record_batch({"node": nodes[starts], "tokens": tokens})

    blocks = in_stable_order(docs.select("text")).mapInArrow(
        lambda batches: map(build_postings, split_batches(batches)), BLOCK_SCHEMA
    )
    shared_blocks = shards.shuffle(blocks).mapInArrow(filter_shared, BLOCK_SCHEMA)
    return shards.shuffle(shared_blocks).mapInArrow(
        group_by_node, "node long, tokens array<long>"
    )
