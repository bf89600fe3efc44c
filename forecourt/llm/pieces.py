"""SentencePiece encoding and decoding for DataFrames, with ids that match the ``sentencepiece`` library.

Neither operation needs a shuffle. The vocabulary (about 1 MB) is broadcast.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    replace,
    when,
)

from forecourt.llm.arrays import get_bytes_and_offsets
from forecourt.llm.piece_model import (
    SPACE_MARK,
    BacktrackingEncoder,
    PieceType,
    PieceModel,
)
from forecourt.llm.segments import SegmentEncoder
from forecourt.llm.tasks import repartition_if_small, with_computed_columns

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Add an ``ids`` column encoding each full text, without BOS or EOS ids. Null or empty text yields an empty array.

    ``with_decoded`` also adds the ``decoded`` column of ``decode_pieces`` in the same pass, for round-trip validation.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[list]:
        can_split, encoder, decoder = _prepare_codec(model_broadcast.value)
        for ids in SegmentEncoder(
            can_split, partial(map, encoder.encode)
        ).encode_batches(batches):
            yield [ids, decoder.decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_computed_columns(
        repartition_if_small(docs),
        _normalize_text(make_valid_utf8("text"), model),
        encode,
        schema,
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null array decodes to an empty string, null or out-of-vocabulary ids are treated as the unknown piece, and
    each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[list]:
        decoder = _Decoder(model_broadcast.value)
        return ([decoder.decode(ids)] for ids in batches)

    return with_computed_columns(df, coalesce("ids", array()), decode, "decoded string")


class _Decoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._kinds = np.array(model.kinds, np.int8)
        self._surfaces = pa.array(
            map(model.surface, range(len(model.pieces))), pa.large_binary()
        )

    def decode(self, batch: pa.ListArray) -> list[str]:
        ids = batch.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            self._model.kinds.index(PieceType.UNKNOWN),
        )
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        piece_types = self._kinds.take(ids)
        row_offsets = batch.offsets.to_numpy()
        return [
            self._text(
                data, byte_offsets[start : end + 1], piece_types[start:end].tobytes()
            )
            for start, end in pairwise(row_offsets - row_offsets[0])
        ]

    def _text(
        self, data: np.ndarray, byte_offsets: np.ndarray, piece_types: bytes
    ) -> str:
        # A multi-byte character must not span a control piece.
        boundaries = [0, len(piece_types)]
        if PieceType.CONTROL in piece_types:
            boundaries = np.cumsum(
                [0, *(len(list(run)) for _, run in groupby(piece_types))]
            )
        text = "".join(
            _decode_bytes(data[byte_offsets[start] : byte_offsets[end]].tobytes())
            for start, end in pairwise(boundaries)
        )
        starts_with_normal_piece = piece_types.lstrip(
            bytes([PieceType.CONTROL])
        ).startswith(bytes([PieceType.NORMAL]))
        return (
            text.removeprefix(" ")
            if self._model.adds_space and starts_with_normal_piece
            else text
        )


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _normalize_text(text: Column, model: PieceModel) -> Column:
    normalized = concat(
        lit(" " if model.adds_space else ""), replace(text, lit(SPACE_MARK), lit(" "))
    )
    return when(text != "", normalized).otherwise("")


@lru_cache(maxsize=1)
def _prepare_codec(
    model: PieceModel,
) -> tuple[np.ndarray, BacktrackingEncoder, _Decoder]:
    """Build the split table, encoder and decoder for a model. Cached so that each worker builds them once."""
    return _build_split_table(model), BacktrackingEncoder(model), _Decoder(model)


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of safe split points: byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {
        pair
        for piece in model.ids_of(PieceType.NORMAL)
        for pair in pairwise(piece.encode())
    }:
        can_split[pair] = False
    return can_split
