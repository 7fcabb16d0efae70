"""NumPy helpers for hashing and for ragged arrays: many short lists stored in one flat array.

The lists are delimited by ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Compute a well-distributed, element-wise unsigned 64-bit hash of one or more integer arrays."""
    hashed = values.astype(np.uint64)
    hashed ^= hashed >> np.uint64(30)
    hashed *= _FIRST_MULTIPLIER
    hashed ^= hashed >> np.uint64(27)
    hashed *= _SECOND_MULTIPLIER
    hashed ^= hashed >> np.uint64(31)
    return (
        mix_hash(hashed + others[0].astype(np.uint64) * GOLDEN_RATIO_64, *others[1:])
        if others
        else hashed
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each value's position within its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each list with a ufunc such as ``np.maximum``, using ``fill_value`` for empty lists."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values[: offsets[-1]], offsets[non_empty])
    result = np.full(len(offsets) - 1, fill_value, reduced.dtype)
    result[non_empty] = reduced
    return result


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_lists(np.add, values, offsets)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
