"""Counts keyed by 64-bit hash, stored as sorted arrays in shared files that workers memory-map."""

import math
import uuid
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyarrow import fs

from airledger.llm.batches import sizes_to_bounds, hash_rows, stable_argsort
from airledger.llm.shards import Shards, downcast_unsigned

_KEYS_PER_BUCKET = 16
_MOST_MAPPED_FILES = 256
_MAX_FETCHED_FILES = 8


class Volume(NamedTuple):
    """Concatenated arrays for a range of consecutive shards."""

    shard_bounds: np.ndarray
    """Start offset of each shard's buckets."""
    value_bounds: np.ndarray
    """Start offset of each shard's rows in ``values``."""
    bucket_bounds: np.ndarray
    """Bucket offsets. A hash's upper 32 bits select the bucket, so only the lower 32 are stored."""
    keys: np.ndarray
    codes: np.ndarray
    """Each key's index into its shard's ``values``, a dictionary of distinct rows of counts."""
    values: np.ndarray


_EMPTY_SHARD = Volume(
    *(np.array(part, np.uint8) for part in ([0, 1], [0, 0], [0, 0], [], [], []))
)


def shards_per_volume(folder: str, shard_count: int) -> int:
    """Return the number of shards to store in each file.

    Every batch accesses every file, so the number of memory-mapped files should be low. Remote
    files have to be downloaded and must stay small.
    """
    return (
        max(math.ceil(shard_count / _MOST_MAPPED_FILES), 1)
        if folder.startswith("file:")
        else 1
    )


class HashArrays:
    """A map from hashes to ``width`` counts, with one file per ``span`` shards in ``folder``.

    Lookups have a false positive rate of about four in a billion. Files on a mounted file system
    are memory-mapped. Files in HDFS or an object store have to be downloaded instead.
    """

    def __init__(self, folder: str, shards: Shards, width: int, span: int = 1):
        self.folder = folder
        self.shards = shards
        self.width = width
        self.span = span
        self.volume_count = math.ceil(shards.count / span)
        self._open: dict[int, Volume | None] = {}

    def write(self, hashes: np.ndarray, counts: Sequence[np.ndarray]) -> None:
        """Write one complete shard as a single-shard volume."""
        bucket_count = len(hashes) // _KEYS_PER_BUCKET + 1
        buckets = self._buckets(hashes, bucket_count)
        keys = hashes.astype(np.uint32)
        order = stable_argsort(buckets << 32 | keys)
        codes = pa.array(hash_rows(counts)).dictionary_encode().indices.to_numpy()
        distinct_indices = np.zeros(codes.max() + 1, np.int64)
        distinct_indices[codes] = np.arange(len(codes))
        shard = Volume(
            shard_bounds=np.array([0, bucket_count]),
            value_bounds=np.array([0, len(distinct_indices)]),
            bucket_bounds=sizes_to_bounds(np.bincount(buckets, minlength=bucket_count)),
            keys=keys[order],
            codes=downcast_unsigned(codes)[order],
            values=downcast_unsigned(
                np.column_stack(
                    [column[distinct_indices].astype(np.uint64) for column in counts]
                )
            ),
        )
        self._store(self.shards.of(hashes[:1])[0], [shard])

    def bind(self, volume_id: int, source: "HashArrays") -> None:
        """Compact single-shard files from ``source`` into a volume, copying one at a time."""
        shard_ids = range(volume_id * self.span, (volume_id + 1) * self.span)
        shards = [source._read(shard_id) for shard_id in shard_ids]
        if any(shards):
            self._store(volume_id, [shard or _EMPTY_SHARD for shard in shards])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return counts with shape ``(width, len(hashes))``, using zeros for missing hashes."""
        volume_ids = downcast_unsigned(self.shards.of(hashes) // self.span)
        order = np.argsort(volume_ids, kind="stable")
        grouped_hashes = hashes[order]
        rows = [np.zeros((0, self.width), np.uint8)]
        for volume_id, (start, stop) in enumerate(
            pairwise(sizes_to_bounds(np.bincount(volume_ids)))
        ):
            if start < stop:
                rows.append(self._rows(volume_id, grouped_hashes[start:stop]))
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            np.concatenate(rows)
            .take(inverse_order, axis=0)
            .T.astype(np.int64, order="C")
        )

    def keep_open_in(self, worker_state: dict) -> None:
        """Share the open-file cache with other tasks that pass the same ``worker_state``."""
        self._open = worker_state.setdefault(self.folder, {})

    def histogram(self, shard_id: int, column: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's counts in ``column`` and the number of keys with each count.

        The returned counts may contain duplicates.
        """
        volume_id, shard_offset = divmod(shard_id, self.span)
        if not (volume := self.volume(volume_id)):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds_slice = slice(shard_offset, shard_offset + 2)
        codes = volume.codes[
            slice(*volume.bucket_bounds[volume.shard_bounds[bounds_slice]])
        ]
        counts = volume.values[slice(*volume.value_bounds[bounds_slice]), column]
        return counts.astype(np.int64), np.bincount(codes)

    def volume(self, volume_id: int) -> Volume | None:
        """Return the volume, loading it on a cache miss, or None if it contains no hashes."""
        if volume_id not in self._open:
            is_mapped = isinstance(self._locate(volume_id)[0], fs.LocalFileSystem)
            if not is_mapped and len(self._open) >= _MAX_FETCHED_FILES:
                self._open.popitem()
            self._open[volume_id] = self._read(volume_id)
        return self._open[volume_id]

    def _store(self, volume_id: int, shards: Sequence[Volume]) -> None:
        """Write the volume atomically so tasks can be retried safely."""
        filesystem, path = self._locate(volume_id)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as sink:
            for name, parts in zip(Volume._fields, zip(*shards)):
                (_write_bounds if name.endswith("bounds") else _write_concatenated)(
                    sink, parts
                )
                sink.write(bytes(-sink.tell() % npy.ARRAY_ALIGN))
        filesystem.move(temp_path, path)

    def _read(self, volume_id: int) -> Volume | None:
        filesystem, path = self._locate(volume_id)
        if not filesystem.get_file_info(path).is_file:
            if (
                filesystem.get_file_info(path.rpartition("/")[0]).type
                != fs.FileType.Directory
            ):
                raise FileNotFoundError(
                    f"This worker cannot see the folder {self.folder}"
                )
            return None
        with filesystem.open_input_file(path) as file:
            volume = Volume(*(_read_next_array(file) for _ in Volume._fields))
        return volume._replace(
            shard_bounds=volume.shard_bounds.astype(np.int64),
            value_bounds=volume.value_bounds.astype(np.int64),
            values=volume.values.reshape(-1, self.width),
        )

    def _rows(self, volume_id: int, hashes: np.ndarray) -> np.ndarray:
        """Look up the counts for hashes that all belong to the given volume."""
        if not (volume := self.volume(volume_id)):
            return np.zeros((len(hashes), self.width), np.uint8)
        shard_offsets = self.shards.of(hashes).astype(np.int64) - volume_id * self.span
        positions, is_present = self._search(volume, shard_offsets, hashes)
        value_indices = volume.value_bounds[shard_offsets] + volume.codes.take(
            positions, mode="clip"
        )
        rows = volume.values.take(value_indices, axis=0, mode="clip")
        rows[~is_present] = 0
        return rows

    def _search(
        self, volume: Volume, shard_offsets: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search for each hash within its bucket."""
        bucket_counts = np.diff(volume.shard_bounds).astype(np.uint64)
        buckets = volume.shard_bounds[shard_offsets] + self._buckets(
            hashes, bucket_counts[shard_offsets]
        )
        keys = hashes.astype(np.uint32)
        positions, ends = (
            volume.bucket_bounds[buckets + offset].astype(np.int64) for offset in (0, 1)
        )
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (1 << bit)
            should_advance = (probes < ends) & (
                volume.keys.take(probes, mode="clip") <= keys
            )
            positions = np.where(should_advance, probes, positions)
        return positions, (positions < ends) & (
            volume.keys.take(positions, mode="clip") == keys
        )

    def _buckets(
        self, hashes: np.ndarray, bucket_count: int | np.ndarray
    ) -> np.ndarray:
        return ((self.shards.scaled(hashes) & 0xFFFFFFFF) * bucket_count >> 32).astype(
            np.int64
        )

    def _locate(self, volume_id: int) -> tuple[fs.FileSystem, str]:
        filesystem, path = fs.FileSystem.from_uri(f"{self.folder}/{volume_id}.arrays")
        if isinstance(filesystem, fs.LocalFileSystem):
            filesystem = fs.LocalFileSystem(use_mmap=True)
        return filesystem, path


def _write_concatenated(sink: pa.NativeFile, parts: Sequence[np.ndarray]) -> None:
    """Write ``parts`` as one flat array in NumPy's ``.npy`` format."""
    dtype = np.result_type(*{part.dtype for part in parts})
    _write_header(sink, dtype, sum(part.size for part in parts))
    for part in parts:
        sink.write(part.astype(dtype, copy=False).tobytes())


def _write_bounds(sink: pa.NativeFile, parts: Sequence[np.ndarray]) -> None:
    """Write zero-based offset arrays as one array, rebasing each onto the previous end offset."""
    starts = sizes_to_bounds(np.array([int(part[-1]) for part in parts]))
    dtype = downcast_unsigned(starts).dtype
    _write_header(sink, dtype, 1 + sum(len(part) - 1 for part in parts))
    sink.write(bytes(dtype.itemsize))
    for start, part in zip(starts.tolist(), parts):
        sink.write((part[1:].astype(dtype) + start).tobytes())


def _write_header(sink: pa.NativeFile, dtype: np.dtype, size: int) -> None:
    npy.write_array_header_1_0(
        sink, {"descr": dtype.str, "fortran_order": False, "shape": (size,)}
    )


def _read_next_array(file: pa.NativeFile) -> np.ndarray:
    """Read the array at the current file position (zero-copy if the file is memory-mapped)."""
    npy.read_magic(file)
    (size,), _, dtype = npy.read_array_header_1_0(file)
    byte_count = size * dtype.itemsize
    return np.frombuffer(
        file.read_buffer(byte_count + -byte_count % npy.ARRAY_ALIGN), dtype, size
    )
