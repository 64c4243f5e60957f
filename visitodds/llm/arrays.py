"""Helpers for ragged arrays stored as a flat buffer plus offsets, used for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    if len(keys):
        run_starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from (
            slice(*bounds) for bounds in pairwise([0, *run_starts.tolist(), len(keys)])
        )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices. A slice may exceed ``target_size`` by less than its last item's size."""
    return runs(lengths_to_offsets(sizes)[:-1] // target_size)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. The input must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at the given offsets into an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.decode().encode("utf-32-le"), "<i4")
