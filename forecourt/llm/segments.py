"""Tokenization with a per-task cache, to avoid re-encoding repeated words.

A tokenizer has boundaries that no token crosses, such as the end of a word. Texts are split at these boundaries, and
only segments missing from the task's cache are encoded.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import get_bytes_and_offsets, slice_by_bytes

_SLICE_BYTES = 2 * 2**20
_REMEMBERED_SEGMENTS = 500_000
_MAX_CACHE_BYTES = 32 * 2**20


class SegmentEncoder:
    """Encodes texts segment by segment, in bounded memory.

    ``can_split[a, b]`` is true if splitting wherever byte ``b`` follows byte ``a`` leaves the token ids unchanged.
    ``encode`` maps segments to their token ids, packed as little-endian 32-bit integers.
    """

    def __init__(
        self, can_split: np.ndarray, encode: Callable[[list[str]], Iterable[bytes]]
    ):
        self._can_cut = can_split.ravel()
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of all texts in order, a few megabytes at a time. Texts must not be null."""
        for texts in batches:
            yield from map(self._encode_slice, slice_by_bytes(texts, _SLICE_BYTES))

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()

        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, token_offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        offsets = token_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids.view("<i4"))

    def _look_up(self, segments: list[str]) -> list[bytes]:
        if (
            len(self._known) > _REMEMBERED_SEGMENTS
            or self._known_bytes > _MAX_CACHE_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, segments))
        cache_misses = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        for index, token_ids in zip(
            cache_misses,
            self._encode([segments[index] for index in cache_misses]),
            strict=True,
        ):
            encoded[index] = self._known[segments[index]] = token_ids
            self._known_bytes += len(token_ids)
        return encoded
