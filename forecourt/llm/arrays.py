"""Small NumPy and Arrow idioms for the code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that carries every bit into the top ones.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, a bijection on unsigned 64-bit numbers in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + count - 1`` for each start and count, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view of contiguous bytes whose element ``i`` is the 8-byte word that starts at byte ``i``."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets at which its values start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def slice_by_bytes(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices of a string or binary array without nulls, of ``size`` bytes plus at most one value."""
    lengths = pc.binary_length(values).to_numpy()
    for start, end in pairwise(
        find_run_boundaries((np.cumsum(lengths) - lengths) // size)
    ):
        yield values[start:end]
