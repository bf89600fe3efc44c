"""Compact shuffle format for suffixes: adjacent suffixes in the same bucket share their bytes.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer, the smallest hash of its 16-byte
substrings. Equal windows have equal anchors, so the anchor can serve as the radix sort's leading digit. Unlike the
leading bytes, it is evenly distributed and stays constant over about 18 adjacent 50-byte windows. Such a run is
shuffled as one *snippet*, which costs under four bytes per suffix instead of fifty.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    find_run_boundaries,
    mix64,
    sliding_word_view,
)
from forecourt.llm.suffix_sort import equal_prefix_groups

ANCHOR_BYTES = 16

# A snippet's status (``fate``) is one of these, or the start offset of an identical snippet in the same document,
# whose status it inherits.
UNDECIDED, REPEATED = -2, -1

_CACHE_BYTES = 2**15
_HEADER = struct.Struct("<qq")


@dataclass(frozen=True)
class WindowConfig:
    """The window length and the size of the key space that anchors are hashed into."""

    length: int
    keys: int

    @property
    def per_snippet(self) -> int:
        return self.length - ANCHOR_BYTES + 1

    @property
    def row_bytes(self) -> int:
        """The maximum snippet size in bytes, rounded up to whole 8-byte words."""
        return -(-(self.length + self.per_snippet - 1) // 8) * 8

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each window in ``data``."""
        words = sliding_word_view(data, "<u8") * GOLDEN_GAMMA
        min_hashes = ((words[:-8] ^ (words[:-8] >> 29)) + words[8:]) * GOLDEN_GAMMA
        covered = 1
        while covered < self.per_snippet:
            step = min(covered, self.per_snippet - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.keys)).astype(np.int64)

    def used_bytes(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each snippet's row, given its window count."""
        masks = (
            np.arange(self.row_bytes)
            < np.arange(self.per_snippet + 1)[:, None] + self.length - 1
        )
        return masks.take(counts, axis=0)


@dataclass(frozen=True)
class Snippets:
    """Runs of ``count`` windows at byte ``start`` of a ``document``. ``rows`` holds the bytes of undecided runs."""

    windows: WindowConfig
    key: np.ndarray
    document: np.ndarray
    start: np.ndarray
    count: np.ndarray
    fate: np.ndarray
    rows: np.ndarray

    @classmethod
    def cut(
        cls,
        config: WindowConfig,
        data: np.ndarray,
        doc_offsets: np.ndarray,
        doc_ids: np.ndarray,
        span: range,
        key_range: range,
    ) -> "Snippets":
        """Extract the windows of the concatenated ``data`` that start in ``span`` and have a key in ``key_range``."""
        run_starts, anchors = [], []
        for block_start in span[::_CACHE_BYTES]:
            block_anchors = config.anchors(
                data[
                    block_start : min(block_start + _CACHE_BYTES, span.stop)
                    + config.length
                    - 1
                ]
            )
            changes = find_run_boundaries(block_anchors)[:-1]
            run_starts.append(block_start + changes)
            anchors.append(block_anchors[changes])
        changes = find_run_boundaries(np.concatenate(anchors))[:-1]
        run_starts = np.concatenate(run_starts)[changes]
        anchors = np.concatenate(anchors)[changes]

        # Also split runs at the first window that would cross into the next document, and at that document's start.
        doc_boundaries = np.concatenate(
            [doc_offsets, doc_offsets - config.length + 1]
        ).clip(span.start, span.stop)
        split_points = np.sort(
            np.concatenate([run_starts, doc_boundaries, [span.stop]]), kind="stable"
        )
        split_points = split_points[find_run_boundaries(split_points)[:-1]]
        starts = split_points[:-1]
        counts = np.diff(split_points)
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        key = config.keys_of(anchors[np.searchsorted(run_starts, starts, "right") - 1])
        counts[
            (starts + config.length > doc_offsets[doc_indices + 1])
            | (key < key_range.start)
            | (key >= key_range.stop)
        ] = 0

        run_ids, offsets, counts = _split_runs(counts, config.per_snippet)
        starts = starts[run_ids] + offsets
        doc_indices = doc_indices[run_ids]
        padded = np.pad(
            data[span.start : span.stop + config.length], (0, config.row_bytes)
        )
        rows = sliding_window_view(padded, config.row_bytes)[
            starts - span.start
        ] * config.used_bytes(counts)
        status = np.full(len(run_ids), UNDECIDED)
        return cls(
            config,
            key[run_ids],
            doc_ids[doc_indices],
            starts - doc_offsets[doc_indices],
            counts,
            status,
            rows,
        )

    def collapse(self) -> "Snippets":
        """Deduplicate identical snippets. Only the first stays undecided, so their bytes are shuffled once."""
        undecided = np.flatnonzero(self.fate == UNDECIDED)
        rows = self.rows.take(undecided, axis=0)
        contents = pa.Array.from_buffers(
            pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
        )
        group_ids = contents.dictionary_encode().indices.to_numpy().astype(np.int64)
        has_duplicate = np.bincount(group_ids)[group_ids] > 1
        duplicates = undecided[has_duplicate]
        # Rows are zero-padded, so the count is needed to tell a snippet that ends in zeros from a shorter one.
        group_ids = (
            group_ids[has_duplicate] * (self.windows.per_snippet + 1)
            + self.count[duplicates]
        )

        order = np.lexsort(
            [self.start[duplicates], self.document[duplicates], group_ids]
        )
        duplicates = duplicates[order]
        boundaries = find_run_boundaries(group_ids[order])
        originals = np.repeat(duplicates[boundaries[:-1]], np.diff(boundaries))
        status = self.fate.copy()
        status[duplicates] = np.where(
            self.document[duplicates] > self.document[originals],
            REPEATED,
            self.start[originals],
        )
        status[originals] = UNDECIDED
        return replace(self, fate=status)

    def scatter(self, hot_keys: np.ndarray, key_range: range) -> "Snippets":
        """Rehash each undecided window of a hot anchor into ``key_range`` by its full contents, to reduce skew."""
        is_hot = np.isin(self.key, hot_keys) & (self.fate == UNDECIDED)
        if not is_hot.any():
            return self
        hot = self.take(np.flatnonzero(is_hot))
        width = self.windows.row_bytes
        run_ids, offsets, counts = _split_runs(hot.count, 1)
        rows = sliding_window_view(np.pad(hot.rows.ravel(), (0, width)), width)[
            run_ids * width + offsets
        ]
        rows[:, self.windows.length :] = 0
        hashes = np.zeros(len(rows), np.uint64)
        for word in rows.view("<u8").T:
            hashes = mix64(hashes + word)
        key = key_range.start + (hashes % np.uint64(len(key_range))).astype(np.int64)
        rehashed = Snippets(
            self.windows,
            key,
            hot.document[run_ids],
            hot.start[run_ids] + offsets,
            counts,
            hot.fate[run_ids],
            rows,
        )
        return Snippets.joined(
            [self.take(np.flatnonzero(~is_hot)), rehashed.collapse()]
        )

    def decide(self) -> list[np.ndarray]:
        """Return the document, start, count and status of duplicate runs. Requires all snippets for each key."""
        undecided = np.flatnonzero(self.fate == UNDECIDED)
        undecided = undecided[np.argsort(self.key[undecided])]
        min_doc_ids, max_doc_ids = _group_min_max(
            self.document[undecided], find_run_boundaries(self.key[undecided])
        )
        candidates = self.take(undecided[min_doc_ids < max_doc_ids])

        run_ids, offsets, _ = _split_runs(candidates.count, 1)
        data = np.pad(candidates.rows.ravel(), (0, 8))
        suffixes = run_ids * self.windows.row_bytes + offsets
        order, boundaries = equal_prefix_groups(
            data, suffixes, candidates.key[run_ids], self.windows.length
        )
        doc_ids = candidates.document[run_ids[order]]
        duplicates = np.sort(order[doc_ids > _group_min_max(doc_ids, boundaries)[0]])

        boundaries = find_run_boundaries(
            run_ids[duplicates], duplicates - np.arange(len(duplicates))
        )
        run_starts = duplicates[boundaries[:-1]]
        is_decided = self.fate != UNDECIDED
        return [
            np.append(
                self.document[is_decided], candidates.document[run_ids[run_starts]]
            ),
            np.append(
                self.start[is_decided],
                candidates.start[run_ids[run_starts]] + offsets[run_starts],
            ),
            np.append(self.count[is_decided], np.diff(boundaries)),
            np.append(self.fate[is_decided], np.full(len(run_starts), REPEATED)),
        ]

    def deal(self, keys_per_bucket: int) -> Iterator[tuple[int, bytes]]:
        """Serialize the snippets into one compressed payload per non-empty bucket."""
        ordered = self.take(np.argsort(self.key))
        codec = pa.Codec("zstd", 1)
        buckets = ordered.key // keys_per_bucket
        for bucket_start, bucket_end in pairwise(find_run_boundaries(buckets).tolist()):
            key, document, start, count, status, rows = (
                column[bucket_start:bucket_end] for column in ordered._columns()
            )
            metadata = np.stack(
                [np.diff(key, prepend=0), document, start, count, status]
            ).astype("<i8")
            # Split into byte planes so the high bytes of small integers form long, compressible runs of zeros.
            planes = codec.compress(
                metadata.view(np.uint8).reshape(5, -1, 8).swapaxes(1, 2).tobytes(),
                asbytes=True,
            )
            text = rows[status == UNDECIDED][
                self.windows.used_bytes(count[status == UNDECIDED])
            ]
            yield buckets[bucket_start], _HEADER.pack(
                len(key), len(planes)
            ) + planes + codec.compress(text, asbytes=True)

    @classmethod
    def unpack(cls, config: WindowConfig, payloads: Sequence[bytes]) -> "Snippets":
        codec, parts = pa.Codec("zstd"), []
        for payload in payloads:
            (num_snippets, plane_bytes), body = (
                _HEADER.unpack_from(payload),
                memoryview(payload)[_HEADER.size :],
            )
            planes = np.frombuffer(
                codec.decompress(body[:plane_bytes], 5 * 8 * num_snippets), np.uint8
            ).reshape(5, 8, num_snippets)
            key_deltas, document, start, count, status = (
                planes.swapaxes(1, 2).copy().view("<i8")[:, :, 0]
            )
            byte_mask = config.used_bytes(count) & (status == UNDECIDED)[:, None]
            rows = np.zeros(byte_mask.shape, np.uint8)
            rows[byte_mask] = np.frombuffer(
                codec.decompress(body[plane_bytes:], np.count_nonzero(byte_mask)),
                np.uint8,
            )
            parts.append(
                cls(config, np.cumsum(key_deltas), document, start, count, status, rows)
            )
        return cls.joined(parts)

    @classmethod
    def joined(cls, parts: Sequence["Snippets"]) -> "Snippets":
        return cls(
            parts[0].windows,
            *map(np.concatenate, zip(*(part._columns() for part in parts)))
        )

    def take(self, indices: np.ndarray) -> "Snippets":
        return Snippets(
            self.windows, *(column.take(indices, axis=0) for column in self._columns())
        )

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self.key, self.document, self.start, self.count, self.fate, self.rows


def _split_runs(
    counts: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_size``. Return each chunk's run index, offset in the run, and size."""
    num_chunks = -(-counts // max_size)
    run_ids = np.repeat(np.arange(len(counts)), num_chunks)
    offsets = concat_ranges(0, num_chunks) * max_size
    return run_ids, offsets, np.minimum(counts[run_ids] - offsets, max_size)


def _group_min_max(values: np.ndarray, boundaries: np.ndarray) -> list[np.ndarray]:
    """Return the minimum and maximum of each value's group."""
    return [
        np.repeat(ufunc.reduceat(values, boundaries[:-1]), np.diff(boundaries))
        for ufunc in (np.minimum, np.maximum)
    ]
