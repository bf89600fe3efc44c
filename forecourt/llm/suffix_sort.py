"""The in-memory passes of a depth-limited, most-significant-digit radix sort of suffixes."""

import numpy as np

from forecourt.llm.arrays import find_run_boundaries, sliding_word_view


def equal_prefix_groups(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes of ``data`` that share their first ``max_depth`` bytes with another in the same bucket.

    ``buckets`` must be sorted ascending, and ``data`` must have seven bytes of padding after the last such prefix. Each
    pass sorts the suffixes within their groups by the next digit, which is as many bytes as fit in 64 bits alongside
    the group id. Singleton groups are dropped, and no suffix is compared beyond ``max_depth``, however long its match.

    Returns indices into ``suffixes`` in sorted order, and the start offset of each group followed by the index count.
    """
    digits = sliding_word_view(data, ">u8")
    order = np.arange(len(suffixes))
    keys = buckets
    depth = 0
    while True:
        sizes = np.diff(find_run_boundaries(keys))
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        if depth == max_depth or not len(order):
            return order, np.append(0, np.cumsum(sizes))
        digit_bytes = min((64 - len(sizes).bit_length()) // 8, max_depth - depth)
        groups = np.repeat(
            np.arange(len(sizes), dtype=np.uint64) << (8 * digit_bytes), sizes
        )
        keys = groups | (digits[suffixes[order] + depth] >> (64 - 8 * digit_bytes))
        digit_order = np.argsort(keys)
        order = order[digit_order]
        keys = keys[digit_order]
        depth = depth + digit_bytes
