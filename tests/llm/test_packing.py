import random
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import segments
from forecourt.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from forecourt.llm.byte_tokens import byte_bpe_encoder, load_byte_bpe
from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from forecourt.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.samples import make_text_df, generate_text, collect_records, read_texts


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(rows: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_packs_every_token_exactly_once(spark, corpus, tokenize):
    expected = []
    for doc_id, text in read_texts(corpus).items():
        ids = np.array([*tokenize(text), 0], "<u4")
        ends = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = collect_records(packed_pieces(spark, corpus))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.02 * sum(row["length"] for row in rows) / 2048 + 2
    )


def test_segmented_encoding_matches_full_text_encoding(tokenize, monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED_SEGMENTS", 100)
    rng = random.Random(0)
    fragments = [
        *"aZ9 .'_\n\t\r\x1c\u0085  　àÅé家😀",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "text|",
        " the",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5_000)
    ]
    texts += [
        " the_s\n_s 1_1 ._. _  _".replace("_", chr(codepoint))
        for codepoint in range(0x600)
    ]
    encoder = byte_bpe_encoder(load_byte_bpe(tokenizer_file(PACKING_TOKENIZER)))
    encoded = encoder.encode_batches([pa.array(texts)[:2_000], pa.array(texts)[2_000:]])
    assert [ids for batch in encoded for ids in batch.to_pylist()] == list(
        map(tokenize, texts)
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe(tokenizer_file("word_bpe_49k.json"))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=6), st.sampled_from([24, 25]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes, capacity):
    def count_next_fit_bins(ordered_sizes: tuple[int, ...]) -> int:
        loads = accumulate(
            ordered_sizes,
            lambda load, size: load + size if load + size <= capacity else size,
        )
        return sum(load == size for load, size in zip(loads, ordered_sizes))

    bin_ids, _ = best_fit_decreasing(np.array(sizes), capacity)
    optimum = min(map(count_next_fit_bins, permutations(sizes)))
    assert (
        -(-sum(sizes) // capacity)
        <= bin_count_lower_bound(np.bincount(sizes, minlength=capacity + 1))
        <= optimum
    )
    assert optimum <= len(set(bin_ids))


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.bincount([34] * 30, minlength=101)) == 15
    assert bin_count_lower_bound(np.bincount([80] * 10 + [25] * 8, minlength=101)) == 12


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 4, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [8, 0, 0, 4])


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.randint(20, 45), 0) for n in range(1_500)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, ids_crc32 long"
    )
    without_exchanges = collect_records(
        pack_pieces(pieces_df, 100, pieces_per_partition=60, max_exchanges=0)
    )
    with_exchanges = collect_records(
        pack_pieces(pieces_df, 100, pieces_per_partition=60)
    )
    assert any(row["gap"] for row in without_exchanges) and len(with_exchanges) == len(
        rows
    )
    assert count_gapless_sequences(with_exchanges, 100) < count_gapless_sequences(
        without_exchanges, 100
    )
    repartitioned = collect_records(
        pack_pieces(pieces_df.repartition(3), 100, pieces_per_partition=60)
    )
    assert sorted(map(str, repartitioned)) == sorted(map(str, with_exchanges))


def test_assembled_sequences_preserve_document_token_ids(spark, tokenize):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(0, 12)) for _ in range(40)]
    pieces_df = tokenize_and_split(
        make_text_df(spark, list(enumerate(texts))),
        tokenizer_file(PACKING_TOKENIZER),
        128,
        end_id=50256,
    )
    tokens_by_doc = {}
    for row in collect_records(assemble_sequences(pack_pieces(pieces_df, 128))):
        assert len(row["ids"]) <= 128
        tokens_by_doc |= {
            doc_id: ids.tolist()
            for doc_id, ids in zip(
                row["doc_ids"], np.split(np.array(row["ids"]), row["offsets"][1:])
            )
        }
    assert tokens_by_doc == {
        doc_id: [*tokenize(text), 50256] for doc_id, text in enumerate(texts)
    }
