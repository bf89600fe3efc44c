"""Bin packing within a single partition, and a lower bound on the number of bins required."""

from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the first item placed in that bin) and its offset within the bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            bins_by_free_space[free_space - size].append(bin_id)
            free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def bin_count_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the bin count, given ``histogram[size]`` items of each size from 0 to the capacity.

    A dual feasible function maps sizes so that items which fit into a bin still do; the mapped total therefore
    bounds the bin count. This uses the functions of Fekete and Schepers, "New classes of fast lower bounds for bin
    packing problems" (2001): items below a threshold map to zero, items that leave less free space than the threshold
    map to a full bin, and the rest keep their size or are rounded down by a step function.
    """
    capacity = len(histogram) - 1
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    # Each function is a pair of mapped sizes and bin capacity, both in integer units.
    functions = [(sizes, capacity)]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(
            (quotient * np.where(remainder == 0, steps, steps + 1), steps * (steps + 1))
        )

    large_item_counts = histogram.sum() - np.cumsum(histogram)[capacity - thresholds]
    bound = 0
    for units, units_per_bin in functions:
        prefix_sums = np.append(0, np.cumsum(histogram * units))
        medium_item_units = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        bound = max(
            bound,
            int((large_item_counts - (-medium_item_units // units_per_bin)).max()),
        )
    return bound
