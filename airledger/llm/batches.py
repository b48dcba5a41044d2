"""Vectorised array helpers for operators that process text in Arrow batches."""

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's intermediate arrays use about 30 times the memory of the batch's text.
BATCH_BYTES = 4 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"

# Parameter constants for glibc's mallopt.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    """Index of each word in ``distinct``."""
    bounds: np.ndarray
    """Word offsets: text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``."""

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has at most roughly ``max_bytes`` of ``text``.

    Full documents are passed as a ``doc`` struct. Their text is extracted from it to avoid
    serialising the text twice.
    """
    reuse_freed_memory()
    for batch in batches:
        if "text" not in batch.column_names:
            batch = batch.append_column("text", batch["doc"].field("text"))
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def reuse_freed_memory() -> None:
    """Tune malloc so that this worker reuses freed array memory across batches.

    By default glibc returns large allocations to the kernel, which must then fault in and zero
    their pages again. On virtual machines this can add 50% to the processing time.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_MMAP_THRESHOLD, 8 * BATCH_BYTES)
        mallopt(_M_TRIM_THRESHOLD, 48 * BATCH_BYTES)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> list[tuple[int, int]]:
    """Return contiguous index ranges that each total under ``max_size`` without their last item."""
    offsets = sizes_to_bounds(sizes)
    target_size = offsets[-1] // (offsets[-1] // max_size + 1) + 1
    starts = np.flatnonzero(run_starts(offsets[:-1] // target_size)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def slice_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    data, offsets = text_bytes(texts)
    is_word_byte = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    words = slice_bytes(
        data.lower().translate(None, separators), sizes_to_bounds(lengths)
    )
    return dictionary_encode_words(words, np.searchsorted(starts, offsets))


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of integer columns using the SplitMix64 finaliser."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False)
        state += np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(factor)
        state ^= state >> np.uint64(31)
    return state


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned integers using the much faster ``sort``.

    Each sort key packs a value's high bits followed by its index. If low bits had to be dropped,
    a final stable sort over the nearly sorted values corrects the order.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys = values.astype(np.uint64, copy=False) >> dropped_bits
    keys <<= index_bits
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= (1 << index_bits) - 1
    order = keys.view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a flat array of indices."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    values, value_set = (
        pa.array(x) if isinstance(x, np.ndarray) else x for x in (values, value_set)
    )
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def lists_by_row(row_indices: np.ndarray, values: pa.Array, row_count: int) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
