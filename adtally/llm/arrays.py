"""NumPy and Arrow helpers for processing rows within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to ``uint64`` with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of contiguous groups."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def chunk_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices that each cost at most ``budget`` plus the cost of one row."""
    starts, _ = find_runs(group_offsets(costs)[:-1] // budget)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def value_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by a space, and their offsets. Nulls are treated as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = group_offsets(value_lengths(delimited))
    return np.frombuffer(delimited.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into contiguous groups of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value, which Spark transfers much faster than an array."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_to_matrix(
    blobs: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_binary` into a matrix."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype).reshape(len(blobs), width)
