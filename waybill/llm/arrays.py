"""NumPy helpers for ragged arrays: variable-length rows stored as a flat array of values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

# Multipliers from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one value to it."""
    return mix64(hashes * GOLDEN_RATIO_64 + values)


def hashes_to_buckets(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``range(num_buckets)``, preserving order."""
    return (((hashes >> 32) * np.asarray(num_buckets, np.uint64)) >> 32).view(np.int64)


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view of the uint64 starting at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and any that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.flatnonzero(np.append(is_run_start, True))


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run longer than one."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``chunk_size`` elements. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array holding the raw bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64, copy=False)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length 64-bit integer columns. Works best when values are small or adjacent ones are close."""
    byte_planes = (
        np.stack([column.view(np.int64) for column in columns])
        .view(np.uint8)
        .reshape(len(columns), -1, 8)
    )
    return zstandard.compress(byte_planes.transpose(0, 2, 1).tobytes(), 1)


def unpack_columns(packed: bytes, num_columns: int) -> np.ndarray:
    """Decompress the output of :func:`pack_columns` into an int64 matrix with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        num_columns, 8, -1
    )
    return byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(num_columns, -1)
