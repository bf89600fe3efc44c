import random
from array import array
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.piece_model import BacktrackingEncoder, PieceType, PieceModel
from forecourt.llm.pieces import decode_pieces, encode_pieces
from forecourt.llm.queries import PIECE_MODEL, piece_digests
from tests.llm.samples import make_text_df, collect_records, read_texts


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


def test_digests_match_sentencepiece(spark, corpus, library):
    expected = {}
    for doc_id, text in read_texts(corpus).items():
        ids = library.encode(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )
        expected[doc_id] = (doc_id, len(ids), *digests)
    assert {
        row["doc_id"]: tuple(row.values())
        for row in collect_records(piece_digests(spark, corpus))
    } == expected


def test_encoding_random_texts_matches_sentencepiece_and_round_trips(
    spark, model, library
):
    rng = random.Random(0)
    pieces = [*model.ids_of(PieceType.NORMAL), *[" ", "\n", "🦓", "-", "e"] * 1_000]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(3_000)]
    texts += [
        " " * num_spaces + suffix for num_spaces in range(60) for suffix in ("", "the")
    ]
    encoded_df = encode_pieces(make_text_df(spark, list(enumerate(texts))), model)
    for row in collect_records(decode_pieces(encoded_df, model)):
        assert row["ids"] == library.encode(row["text"])
        assert row["decoded"] == row["text"]


def test_decoding_random_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    space_id = library.piece_to_id("▁")
    letter_id = library.piece_to_id("▁a")
    candidate_ids = [
        0,
        1,
        2,
        space_id,
        letter_id,
        259,
        *(3 + byte for byte in "é家 ".encode() + b"\xed\xa0\xff"),
        1_000,
    ]
    rows = [(rng.choices(candidate_ids, k=rng.randint(0, 8)),) for _ in range(3_000)]
    for row in collect_records(
        decode_pieces(spark.createDataFrame(rows, "ids array<int>"), model)
    ):
        assert row["decoded"] == library.decode(row["ids"])


def test_decodes_null_and_out_of_vocabulary_ids(spark, model):
    ids_df = spark.createDataFrame([(None,), ([None, -5, 10**6],)], "ids array<long>")
    assert sorted(
        row["decoded"] for row in collect_records(decode_pieces(ids_df, model))
    ) == ["", 3 * model.unknown_text]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abcd"),
)
def test_backtracking_matches_bpe_merging_with_tied_scores(scores, text):
    scores |= {"a": 0}
    byte_pieces = [f"<0x{byte:02X}>" for byte in b"abcd"]
    model = PieceModel(
        (*scores, *byte_pieces),
        (*scores.values(), 0, 0, 0, 0),
        (PieceType.NORMAL,) * len(scores) + (PieceType.BYTE,) * 4,
    )
    encoder = BacktrackingEncoder(model)
    assert encoder.split(text) == encoder.merge(text)
    assert (
        b"".join(map(model.surface, array("i", encoder.encode(text)))).decode() == text
    )


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="other than BPE"):
        PieceModel.load(tmp_path / "unigram.model")
