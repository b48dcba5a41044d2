"""Shuffle narrow rows of unsigned integers as compressed blocks.

A corpus has about as many n-grams as words. Stored as Spark rows, they would be several times
larger than the text. In compressed blocks, each takes four to ten bytes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    split_ranges_by_size,
    reuse_freed_memory,
    run_starts,
    stable_argsort,
)

BLOCK_SCHEMA = "shard int, block binary"

# Splitting a batch into more blocks than this makes them too small to justify the overhead.
MAX_FAN_OUT = 512


class Shards:
    """Partitions the 64-bit hash space into equal ranges, each processed by one task."""

    def __init__(self, count: int):
        self.count = max(count, 1)
        n_stages = max(math.ceil(math.log(self.count, MAX_FAN_OUT)), 1)
        fan_out = math.ceil(self.count ** (1 / n_stages))
        self._strides = [fan_out**stage for stage in reversed(range(n_stages))]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (self.scaled(hashes) >> 32).astype(np.uint32)

    def scaled(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id in the upper 32 bits and the position in its range in the lower."""
        return (hashes >> 32) * self.count

    def deal(self, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Partition the rows of ``columns`` by hash into blocks routed to their target shards."""
        return _build_blocks(self.of(hashes), columns, self._strides[0])

    def shuffle(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks so partition id equals shard id, in stages if there are many shards."""
        for stride, next_stride in zip(self._strides, self._strides[1:]):
            relay_id = F.expr(
                f"shard + spark_partition_id() % least({stride}, {self.count} - shard)"
            )
            shuffled = blocks.withColumn("relay", relay_id).repartitionById(
                self.count, "relay"
            )
            blocks = shuffled.mapInArrow(_make_repartitioner(next_stride), BLOCK_SCHEMA)
        return blocks.repartitionById(self.count, "shard")


def read_shard_columns(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Return a shard's columns in unspecified row order, or an empty list if it has no rows."""
    reuse_freed_memory()
    return _deserialize_columns(batches)[:-1]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def _make_repartitioner(stride: int):
    def repartition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                pc.binary_length(batch["block"]).to_numpy(), 8 * 2**20
            ):
                *columns, shard_offsets = _deserialize_columns(
                    [batch.slice(start, stop - start)]
                )
                yield _build_blocks(
                    shard_offsets.astype(np.uint32) + batch["shard"][0].as_py(),
                    columns,
                    stride,
                )

    return repartition_blocks


def _build_blocks(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray], stride: int
) -> pa.RecordBatch:
    """Build one block per ``stride`` shards, appending each row's shard offset as a last column."""
    block_ids, order = downcast_unsigned(shard_ids // stride), stable_argsort(
        columns[0]
    )
    order = order[np.argsort(block_ids[order], kind="stable")]
    starts = np.flatnonzero(run_starts(block_ids[order]))
    columns, compressor = [
        *columns,
        downcast_unsigned(shard_ids % stride),
    ], zstandard.ZstdCompressor(level=1)
    groups = zip(*(np.split(column[order], starts)[1:] for column in columns))
    blocks = [_serialize_columns(list(group), compressor) for group in groups]
    base_shard_ids = block_ids[order[starts]].astype(np.int32) * stride
    return pa.record_batch(
        {"shard": base_shard_ids, "block": pa.array(blocks, pa.binary())}
    )


def _serialize_columns(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize columns as a header of byte widths followed by compressed byte planes.

    The first column must be sorted and is delta-encoded.
    """
    columns[0][1:] -= columns[0][:-1].copy()
    columns = [downcast_unsigned(column) for column in columns]
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    stream = compressor.compressobj(sum(column.nbytes for column in columns))
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _deserialize_columns(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    blocks = []
    for batch in batches:
        for block in batch["block"].to_pylist():
            widths = list(block[1 : 1 + block[0]])
            payload = decompressor.decompress(block[1 + len(widths) :])
            planes = np.frombuffer(payload, np.uint8).reshape(sum(widths), -1)
            deltas, *other_columns = (
                column_planes.T.copy().view(f"u{len(column_planes)}").ravel()
                for column_planes in np.split(planes, np.cumsum(widths[:-1]))
            )
            blocks.append(
                [downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)), *other_columns]
            )
    return [np.concatenate(parts) for parts in zip(*blocks)]
