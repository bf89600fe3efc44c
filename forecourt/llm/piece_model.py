"""A SentencePiece BPE vocabulary and an exact backtracking encoder for it.

BPE produces the unique sequence of pieces in which every adjacent pair is compatible, meaning that re-encoding the
pair's text gives the same two pieces. The encoder therefore never runs merges over the full text. It scans left to
right, takes the longest piece compatible with the previous one, and backtracks when there is none.
"""

import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick

# The character that represents a space in a model file.
SPACE_MARK = "▁"

_BPE_MODEL_TYPE = 2
_PAIR_CACHE_SIZE = 300_000


class PieceType(IntEnum):
    """The piece types of the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id. Pieces contain literal spaces instead of ``SPACE_MARK``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[PieceType, ...]
    adds_space: bool = True
    """Whether a space is prepended to each text, so that the first word is tokenized like any other."""
    unknown_text: str = " ⁇ "

    @classmethod
    def load(cls, path: Path | str) -> "PieceModel":
        """Load a ``.model`` file. The model must be lossless: BPE with byte fallback and no normalization."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        piece_types = tuple(
            PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries
        )
        # Field numbers and defaults come from the SentencePiece protobuf schema.
        unsupported = {
            "a model type other than BPE": trainer.get(3) != _BPE_MODEL_TYPE,
            "spaces as suffixes": trainer.get(24, False),
            "no byte fallback": not trainer.get(35, False),
            "normalization rules": normalizer.get(2, b""),
            "removal of extra spaces": normalizer.get(4, True),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(piece_types),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"{path} is not supported, since it has {', '.join(found)}"
            )
        return cls(
            tuple(entry[1].decode().replace(SPACE_MARK, " ") for entry in entries),
            tuple(struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries),
            piece_types,
            bool(normalizer.get(3, True)),
            trainer[44].decode() if 44 in trainer else cls.unknown_text,
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece id decodes to."""
        piece = self.pieces[piece_id]
        piece_type = self.kinds[piece_id]
        if piece_type == PieceType.BYTE:
            return bytes.fromhex(piece[3:5])
        return (
            {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_text}
            .get(piece_type, piece)
            .encode()
        )


class BacktrackingEncoder:
    """A BPE encoder that runs in time linear in the text length."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids_of(PieceType.NORMAL)
        self._byte_ids = {
            model.surface(piece_id)[0]: piece_id
            for piece_id in model.ids_of(PieceType.BYTE).values()
        }
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

        # BPE can only emit a piece if merging the piece's own characters reproduces it.
        reachable = {
            piece: piece for piece in self._ids if self.merge(piece) == [piece]
        }
        self._matcher = ahocorasick.Automaton()
        for piece in reachable:
            prefixes = [
                reachable[piece[:end]]
                for end in range(len(piece), 1, -1)
                if piece[:end] in reachable
            ]
            self._matcher.add_word(piece, (len(piece) - 1, (*prefixes, piece[0])))
        self._matcher.make_automaton()

    def encode(self, text: str) -> bytes:
        """Encode text as packed 32-bit ids. Out-of-vocabulary characters fall back to byte pieces."""
        ids = array("i")
        for piece in self.split(text):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def split(self, text: str) -> list[str]:
        """Split text into the same pieces as ``merge``, using backtracking."""
        # Matches are ordered by end position, so the last one for a given start is the longest. It includes its prefixes.
        candidates: list = list(text)
        for end, (last_char_offset, prefixes) in self._matcher.iter(text):
            candidates[end - last_char_offset] = prefixes

        # Only one compatible sequence can reach a given position, so failed positions never need to be retried.
        failed_bitmap = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        pieces = []
        position = 0
        while position < len(text):
            for piece in candidates[position]:
                end = position + len(piece)
                if not failed_bitmap[end >> 3] >> (end & 7) & 1 and (
                    not pieces or is_compatible(pieces[-1], piece)
                ):
                    pieces.append(piece)
                    position = end
                    break
            else:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                position -= len(pieces.pop())
        return pieces

    def merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no merge applies. Runs in quadratic time."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [get_score(text[i : i + 2], -inf) for i in range(len(text) - 1)]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message. Values are integers or raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << (7 * i) for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
