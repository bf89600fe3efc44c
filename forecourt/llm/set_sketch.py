"""SetSketch: Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Every element of a set generates an exponentially distributed value for each register. A register stores the minimum,
quantized on a log scale with a base just above one. Sketches merge by element-wise maximum. The fraction of matching
registers approximates the Jaccard similarity of two sets, so register bands can be used for locality-sensitive hashing.
"""

import numpy as np

from forecourt.llm.arrays import GOLDEN_GAMMA, mix64

REGISTER_DTYPE = np.dtype("<u2")

# With this base and rate, 16-bit registers support sets of up to 10**18 elements.
_BASE, _RATE = 1.001, 20.0
# Reject a pair if the likelihood ratio of its estimated similarity to the threshold similarity reaches e**20.
_LOG_RATIO_THRESHOLD = 20.0


def compute_sketch(elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes. All registers are 0 for the empty set.

    Each element draws ascending values with exponential spacings, each for a random register. It stops at the first
    value that can't lower any register's minimum, which for most elements of a large set is the first draw.
    """
    minima = np.full(num_registers, np.inf)
    last_values = np.zeros(len(elements))
    total_draws = 0
    while len(elements):
        num_draws = 1 + 5 * num_registers // len(elements)
        bits = mix64(
            elements
            + GOLDEN_GAMMA
            * np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        values = np.log(((bits >> 24).view(np.int64) + 1) * 2.0**-40) / (
            -_RATE * num_registers
        )
        values[0] += last_values
        values = values.cumsum(axis=0)
        register_indices = ((bits & 0xFFFFFF) * np.uint64(num_registers) >> 24).view(
            np.int64
        )
        np.minimum.at(minima, register_indices.ravel(), values.ravel())
        is_active = values[-1] < minima.max()
        elements = elements[is_active]
        last_values = values[-1][is_active]
        total_draws = total_draws + num_draws
    levels = np.floor(1 - np.log(np.maximum(minima, 1e-300)) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


class JointEstimate:
    """Estimates the Jaccard similarity of one set to several others from their registers and cardinalities.

    A register is greater on one side if the element that determines it in the union belongs only to that side's set,
    and equal if it belongs to both. The base is so close to one that the likelihood ignores accidental ties.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(registers > other_registers, axis=1)
        self._less = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = len(registers) - self._greater - self._less
        self._own = size / (size + other_sizes)
        self._other = other_sizes / (size + other_sizes)

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimates of the Jaccard similarities."""
        own_term = self._own**2 * (self._equal + self._less)
        other_term = self._other**2 * (self._equal + self._greater)
        size_product = self._own * self._other
        root = np.sqrt(
            (own_term - other_term) ** 2
            + 4 * self._less * self._greater * size_product**2
        )
        return (own_term + other_term - root) / (
            2 * (self._equal + self._less + self._greater) * size_product
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Flag pairs whose similarity could be at least ``threshold``. The false negative rate is below 10**-8."""
        estimate = self.similarity()
        passes_size_filter = (
            np.minimum(self._own, self._other)
            >= threshold * np.maximum(self._own, self._other) - 1e-12
        )
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(threshold)
        return passes_size_filter & (
            (estimate >= threshold) | (log_ratio < _LOG_RATIO_THRESHOLD)
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        probs = (
            similarity,
            self._own - self._other * similarity,
            self._other - self._own * similarity,
        )
        counts = (self._equal, self._greater, self._less)
        return sum(
            count * np.log(np.maximum(prob, 1e-12))
            for count, prob in zip(counts, probs)
        )
