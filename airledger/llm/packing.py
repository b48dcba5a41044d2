"""Hierarchical multi-length packing of documents into training sequences.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Short documents go into short windows,
where attention is cheap, and the sequences in a training step have similar attention cost.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    sizes_to_bounds,
    slice_bytes,
    split_batches,
    expand_ranges,
)
from airledger.llm.frames import text_size, select_texts
from airledger.llm.tokenizing import broadcast_tokenizer, create_encoder

_SHARD_BYTES = 32 * 2**20
_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset", "tier", "step_id")


class Piece(NamedTuple):
    row: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1024),
    step_size: int = 8,
    max_padding: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack its pieces into windows of ``tiers`` tokens.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` and ``length`` in the document,
    ``ids`` as little-endian 32-bit integers, ``sequence_id``, ``offset`` in the sequence, ``tier``
    and ``step_id``. A step has up to ``step_size`` sequences of the same tier and similar cost.

    Documents are hash-partitioned into evenly sized shards regardless of source, and each task
    packs its shard in batches of a few megabytes. Shorter tiers have no padding. Windows of the
    longest tier need at most ``max_padding`` padding tokens, except for one per batch. A document
    is split only if it exceeds the longest window, or to fill a gap that no whole piece fits.

    A null or empty text yields only the end token. All rows are packed, including duplicates and
    rows with null ids. Length ties are broken by hash, and empty input produces empty output.
    """
    tiers = sorted(set(tiers))
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder(tokenizer.value)
        sequence_count = 0
        for batch in split_batches(batches):
            ids, bounds = encoder.token_ids(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            windows = plan_windows(sizes.tolist(), tiers, max_padding)
            first_id = (batch["shard"][0].as_py() << 32) + sequence_count
            sequence_count += sum(map(len, windows.values()))
            rows, *placement = np.array(
                list(_generate_placements(windows, step_size, first_id))
            ).T
            starts, lengths = placement[:2]
            packed_ids = ids[
                expand_ranges(sizes_to_bounds(sizes)[rows] + starts, lengths)
            ].astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "doc_tokens": sizes[rows],
                    "ids": slice_bytes(packed_ids, 4 * sizes_to_bounds(lengths)).cast(
                        pa.binary()
                    ),
                    **dict(zip(_PLACEMENT_COLUMNS, placement)),
                }
            )

    shard_count = max(math.ceil(text_size(docs) / _SHARD_BYTES), 1)
    placement_schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    return (
        select_texts(docs)
        .withColumn("lot", F.xxhash64("doc_id", "text"))
        .withColumn("shard", F.pmod("lot", F.lit(shard_count)).cast("int"))
        .repartitionById(shard_count, "shard")
        .sortWithinPartitions("lot", "doc_id")
        .mapInArrow(
            pack_partition,
            f"doc_id long, doc_tokens long, ids binary, {placement_schema}",
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``ids``, padded to the tier, and ``piece_lengths``."""
    padding = F.repeat(
        F.lit(pad_id.to_bytes(4, "little").hex()), F.expr("int(tier - n_tokens)")
    )
    content = F.expr("aggregate(parts.ids, X'', (ids, more) -> concat(ids, more))")
    return (
        pieces.groupBy("step_id", "sequence_id", "tier")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "parts"
            ),
        )
        .withColumn("piece_lengths", F.col("parts.length"))
        .withColumn("ids", F.concat(content, F.unhex(padding)))
        .drop("parts")
    )


def plan_windows(
    token_counts: Sequence[int], tiers: Sequence[int], max_padding: int
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents by token count into windows per tier. ``tiers`` must be ascending."""
    max_tier = tiers[-1]
    pool = _PiecePool(
        Piece(row, start, min(max_tier, token_count - start))
        for row, token_count in enumerate(token_counts)
        for start in range(0, token_count, max_tier)
    )
    windows = {tier: [] for tier in tiers}
    for tier, lower_tier in reversed(list(zip(tiers, [0, *tiers]))):
        # A piece goes to the shortest tier it fits, unless it fills a gap in a longer window.
        while pool.longest() > lower_tier:
            window = pool.fill(tier, max_padding if tier == max_tier else 0)
            is_full = sum(piece.length for piece in window) == tier
            windows[tier if is_full else max_tier].append(window)
    return windows


class _PiecePool:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self, pieces: Iterable[Piece]):
        self._pieces = defaultdict(list)
        self._lengths = []
        for piece in pieces:
            self._put(piece)

    def longest(self) -> int:
        return self._lengths[-1] if self._lengths else 0

    def fill(self, capacity: int, max_padding: int) -> list[Piece]:
        """Greedily take the longest pieces that fit. Split the shortest to avoid excess padding."""
        window = []
        while capacity and self._lengths:
            fit_count = bisect_right(self._lengths, capacity)
            if not fit_count and window and capacity <= max_padding:
                break
            piece = self._take(max(fit_count - 1, 0))
            if piece.length > capacity:
                self._put(
                    Piece(piece.row, piece.start + capacity, piece.length - capacity)
                )
                piece = piece._replace(length=capacity)
            window.append(piece)
            capacity -= piece.length
        return window

    def _put(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def _take(self, index: int) -> Piece:
        bucket = self._pieces[self._lengths[index]]
        if len(bucket) == 1:
            del self._lengths[index]
        return bucket.pop()


def _generate_placements(
    windows: dict[int, list[list[Piece]]], step_size: int, sequence_id: int
) -> Iterator[tuple[int, ...]]:
    """Assign sequence ids per tier by attention cost. A step's id is its first sequence's id."""
    for tier, tier_windows in windows.items():
        sorted_windows = sorted(
            tier_windows, key=lambda window: sum(piece.length**2 for piece in window)
        )
        for rank, window in enumerate(sorted_windows):
            offset = 0
            for piece in window:
                yield *piece, sequence_id, offset, tier, sequence_id - rank % step_size
                offset += piece.length
            sequence_id += 1
