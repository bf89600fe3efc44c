import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm.queries import document_shards
from forecourt.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparison import to_sorted_rows
from tests.llm.samples import make_text_df, collect_records, read_texts


def test_shard_and_slot_match_permuted_document_index(spark, corpus):
    texts, expected = read_texts(corpus), []
    positions = FeistelPermutation(len(texts)).forward(np.arange(len(texts))).tolist()
    for doc_id, position in zip(sorted(texts), positions):
        data = (texts[doc_id] or "").encode()
        expected.append(
            (
                doc_id,
                len(data) + 8,
                zlib.crc32(data),
                "rows",
                position % 24,
                position // 24,
                None,
            )
        )
    assert to_sorted_rows(document_shards(spark, corpus)) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-7)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_seed_dependent_and_supports_large_domains():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15)
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([10**15]))


def test_slots_for_duplicate_and_null_ids_are_independent_of_order_and_partitioning(
    spark,
):
    rows = [(n % 5 or None, f"text {n % 40}") for n in range(100)]
    baseline = to_sorted_rows(assign_shards(make_text_df(spark, rows, partitions=1), 7))
    assert baseline == to_sorted_rows(
        assign_shards(make_text_df(spark, rows[::-1], partitions=6), 7)
    )
    assert sorted(slot * 7 + shard for *_, shard, slot in baseline) == list(range(100))


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(make_text_df(spark, [(n, str(n)) for n in range(50)]), 2)
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=10)
    files = sorted(tmp_path.glob("out/shard=1/part=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) == 3
    assert written_ids == [
        row["doc_id"]
        for row in collect_records(sharded_df.filter("shard = 1").orderBy("slot"))
    ]
