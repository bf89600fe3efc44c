import numpy as np
import pytest

from forecourt.llm.nearest import TilingConfig, top_inner_products, build_voronoi_tiles
from forecourt.llm.queries import embedding_neighbours
from forecourt.plain_sql import load_sql
from tests.comparison import assert_matches_sql, to_sorted_rows

SMALL_TILES = TilingConfig(pivots=12, queries_per_tile=8, components_per_tile=600)


def make_vector_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def top_k_by_brute_force(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((matrix @ matrix[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return expected


def clustered(rng: np.random.Generator) -> np.ndarray:
    centres = 1_000 * np.vstack([np.eye(6, dtype=int), -np.eye(6, dtype=int)])
    return centres.repeat(60, axis=0) + rng.integers(-3, 4, (720, 6))


def with_a_hot_vector(rng: np.random.Generator) -> np.ndarray:
    return np.where(
        rng.random((720, 1)) < 1 / 3,
        [9, -9, 9, 0, 0, 1],
        rng.integers(-9, 10, (720, 6)),
    )


def of_very_different_lengths(rng: np.random.Generator) -> np.ndarray:
    return clustered(rng) * rng.choice([0, 1, 1, 1, 2, 300], (720, 1))


def test_neighbours_match_reference_sql(spark, corpus):
    assert_matches_sql(
        embedding_neighbours(spark, corpus), corpus, load_sql("embedding_neighbours")
    )


@pytest.mark.parametrize(
    "shape", [clustered, with_a_hot_vector, of_very_different_lengths]
)
def test_small_tiles_match_brute_force(spark, shape):
    matrix = shape(np.random.default_rng(0))
    vectors_df = make_vector_df(spark, list(enumerate(matrix.tolist())))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 9 = 0"), vectors_df, 5, SMALL_TILES
    )
    assert to_sorted_rows(result_df) == top_k_by_brute_force(
        matrix, range(0, 720, 9), 5
    )


def test_clustered_vectors_are_not_replicated_across_tiles(spark):
    vectors_df = make_vector_df(
        spark, list(enumerate(clustered(np.random.default_rng(0)).tolist()))
    )
    tiles_df = build_voronoi_tiles(
        vectors_df.filter("vec_id % 9 = 0"), vectors_df, 5, SMALL_TILES
    )
    assert tiles_df.select("group").distinct().count() == 12
    assert tiles_df.filter("NOT is_query").count() <= 720


def test_handles_edge_case_rows_and_score_overflow(spark):
    large_value = 2**31 + 1
    rows = [
        (1, [large_value, 1]),
        (2, [large_value]),
        (2, [large_value]),
        (3, []),
        (4, None),
        (None, [5, 5]),
    ]
    vectors_df = make_vector_df(spark, [*rows, (5, [1, None]), (6, [-(2**62)])])
    assert to_sorted_rows(
        top_inner_products(vectors_df.filter("vec_id IN (1, 4)"), vectors_df, 20)
    ) == [
        (1, 1, 2, large_value * large_value),
        (1, 2, 3, 0),
        (1, 3, 6, -(2**63)),
    ]
