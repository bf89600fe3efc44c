"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Queries and data are
partitioned into cells by nearest pivot. Per-cell statistics bound the search radius of each cell's queries, and only
the data within that radius is replicated to the cell. Tiles of bounded size are then scored by matrix multiplication,
and the per-tile top-k results are merged.

Inner product search is reduced to Euclidean search by lifting each data vector onto a sphere, using an extra coordinate
that is 0 for queries and pivots: ``distance(q, s)**2 = |q|**2 + radius**2 - 2 * q.s``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from forecourt.llm.tasks import (
    Columns,
    map_groups,
    materialize_and_cleanup,
    materialize_with_metrics,
    with_computed_columns,
)
from forecourt.operators.keyed import top_k_per_group

_SAMPLES_PER_PIVOT = 8
_ROWS_PER_MATMUL = 2_048
_SCORES_PER_MATMUL = 2**21
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows whose embedding is null or contains a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform(components, lambda x: floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings. These affect the cost and memory usage of a task, but never the result."""

    pivots: int = 512
    queries_per_tile: int = 4_096
    components_per_tile: int = 2**20
    """Target data size per tile, measured as vectors times dimensions."""


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Find up to ``k`` other vectors with the highest inner product for each query.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``. Ties go to the smaller id, and self-matches are excluded. Rows with a null id, vector or component are
    dropped, and rows are deduplicated by id, keeping the greatest vector. Short vectors are zero-padded.
    Scores are clamped to the signed 64-bit range.
    """

    def search_tile(tile: Columns) -> list[np.ndarray]:
        return _top_k_in_tile(tile, k)

    tiles = build_voronoi_tiles(queries, vectors, k, tiling)
    candidates = map_groups(
        tiles,
        ["group", "query_part", "data_part"],
        search_tile,
        "query_id long, vec_id long, score long",
    )
    ranked = top_k_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def build_voronoi_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Partition queries and their candidate vectors into tiles. The output size shows how effective pruning is."""
    (queries, query_metrics), (vectors, vector_metrics) = _deduplicate_and_materialize(
        queries
    ), _deduplicate_and_materialize(vectors)
    dimensions = max(
        query_metrics["dimensions"] or 1, vector_metrics["dimensions"] or 1
    )
    vector = _downcast_vector(
        dimensions,
        max(query_metrics["magnitude"] or 0, vector_metrics["magnitude"] or 0),
    )
    queries = queries.withColumn("vector", vector)
    vectors = vectors.withColumn("vector", vector)

    sample = (
        queries.orderBy(xxhash64("vec_id"))
        .limit(tiling.pivots * _SAMPLES_PER_PIVOT)
        .toArrow()["vector"]
    )
    sample = (
        _to_matrix(sample.combine_chunks())
        if len(sample)
        else np.zeros((1, dimensions))
    )
    pivots = _Pivots(
        _sample_farthest_points(sample, tiling.pivots),
        vector_metrics["squared_norm"] or 0.0,
    )
    queries = materialize_and_cleanup(_assign_cells(queries, pivots, lifted=False))
    cell_stats = _compute_cell_stats(
        queries, _assign_cells(vectors, pivots, lifted=True), pivots, k
    )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    queries_per_tile = min(
        tiling.queries_per_tile, max(1, math.ceil(query_metrics["rows"] / parallelism))
    )
    groups = _Groups.of(
        cell_stats,
        pivots,
        queries_per_tile,
        max(1, tiling.components_per_tile // dimensions),
    )
    return _assign_tiles(queries, vectors, pivots, cell_stats.reach, groups)


@dataclass(frozen=True)
class _Pivots:
    points: np.ndarray
    squared_radius: float
    """Squared radius of the sphere that data vectors are lifted onto."""

    def distances(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """Return the distance from each vector to each pivot."""
        squared_norms = (
            self.squared_radius if lifted else (vectors**2).sum(axis=1, keepdims=True)
        )
        return np.sqrt(
            np.maximum(
                squared_norms
                + (self.points**2).sum(axis=1)
                - 2 * vectors @ self.points.T,
                0,
            )
        )

    def gaps(self) -> np.ndarray:
        return self.distances(self.points, lifted=False)


@dataclass(frozen=True)
class _CellStats:
    """Voronoi cell statistics, indexed by pivot."""

    queries: np.ndarray
    data: np.ndarray
    data_radius: np.ndarray
    reach: np.ndarray
    """Search radius: an upper bound on the distance from the pivot to any neighbour of the cell's queries."""


@dataclass(frozen=True)
class _Groups:
    """Groups of nearby cells that are processed together, with each group's query and data partition counts."""

    of_cell: np.ndarray
    query_parts: np.ndarray
    data_parts: np.ndarray

    @classmethod
    def of(
        cls,
        cell_stats: _CellStats,
        pivots: _Pivots,
        queries_per_tile: int,
        vectors_per_tile: int,
    ) -> "_Groups":
        pivot_distances = pivots.gaps()
        cell_to_group = np.full(len(cell_stats.queries), -1)
        query_parts = []
        data_parts = []
        while len(
            unassigned := np.flatnonzero((cell_to_group < 0) & (cell_stats.queries > 0))
        ):
            nearest_cells = unassigned[
                np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
            ]
            num_cells = np.searchsorted(
                np.cumsum(cell_stats.queries[nearest_cells]), queries_per_tile, "right"
            )
            members = nearest_cells[: max(1, num_cells)]
            cell_to_group[members] = len(query_parts)
            within_radius = (
                pivot_distances[members] - cell_stats.data_radius
                <= cell_stats.reach[members, None]
            ).any(axis=0)
            query_parts.append(
                math.ceil(cell_stats.queries[members].sum() / queries_per_tile)
            )
            data_parts.append(
                max(
                    1,
                    math.ceil(cell_stats.data[within_radius].sum() / vectors_per_tile),
                )
            )
        return cls(
            cell_to_group,
            np.array(query_parts, np.int64),
            np.array(data_parts, np.int64),
        )


def _deduplicate_and_materialize(df: DataFrame) -> tuple[DataFrame, dict]:
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    components = col("vector").cast("array<double>")
    return materialize_with_metrics(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max("vector").alias("vector")
        ),
        rows=count("*"),
        dimensions=F.max(size("vector")),
        magnitude=F.max(greatest(array_max(components), -array_min(components))),
        squared_norm=F.max(aggregate(components, lit(0.0), lambda acc, x: acc + x * x)),
    )


def _downcast_vector(dimensions: int, magnitude: float) -> Column:
    """Zero-pad the vector to ``dimensions`` and cast it to the smallest integer type that fits all components."""
    type_limits = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": math.inf}
    element_type = next(
        name for name, limit in type_limits.items() if magnitude < limit
    )
    return concat("vector", array_repeat(lit(0), dimensions - size("vector"))).cast(
        f"array<{element_type}>"
    )


def _sample_farthest_points(sample: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to ``max_points`` points by farthest-point sampling, which keeps the largest cell radius small."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    while len(selected) < max_points and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, ((sample - sample[selected[-1]]) ** 2).sum(axis=1)
        )
    return sample[selected]


def _assign_cells(df: DataFrame, pivots: _Pivots, lifted: bool) -> DataFrame:
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[list]:
        for vectors in _iter_matrices(batches):
            distances = pivots.distances(vectors, lifted)
            yield [distances.argmin(axis=1), distances.min(axis=1)]

    return with_computed_columns(
        df, col("vector"), find_nearest_pivots, "cell int, distance double"
    )


def _compute_cell_stats(
    queries: DataFrame, data: DataFrame, pivots: _Pivots, k: int
) -> _CellStats:
    """Compute each cell's search radius, collecting only its query and data counts, radii and ``k + 1`` distances."""

    def collect_counts_and_radii(df: DataFrame) -> np.ndarray:
        counts_and_radii = np.zeros((2, len(pivots.points)))
        for cell, *stats in (
            df.groupBy("cell").agg(count("*"), F.max("distance")).collect()
        ):
            counts_and_radii[:, cell] = stats
        return counts_and_radii

    data = materialize_and_cleanup(data.select("cell", "distance"))
    (query_counts, query_radius), (data_counts, data_radius) = collect_counts_and_radii(
        queries
    ), collect_counts_and_radii(data)
    closest = top_k_per_group(data, ["cell"], ["distance"], k + 1, "place").toArrow()

    # By the triangle inequality, k + 1 vectors lie within ``knn_bound`` of a pivot; the extra one allows for a self-match.
    knn_bound = np.full(len(pivots.points), np.inf)
    if closest.num_rows > k:
        cells = closest["cell"].to_numpy()
        distances = closest["distance"].to_numpy()
        knn_bound = np.array(
            [
                np.partition(pivot_distances[cells] + distances, k)[k]
                for pivot_distances in pivots.gaps()
            ]
        )
    tolerance = 1e-6 * (
        math.sqrt(pivots.squared_radius)
        + np.linalg.norm(pivots.points, axis=1).max()
        + query_radius
    )
    search_radius = np.where(
        query_counts > 0, knn_bound + 2 * query_radius + tolerance, -np.inf
    )
    return _CellStats(query_counts, data_counts, data_radius, search_radius)


def _assign_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    pivots: _Pivots,
    search_radius: np.ndarray,
    groups: _Groups,
) -> DataFrame:
    membership = (groups.of_cell[:, None] == np.arange(len(groups.query_parts))).astype(
        np.float32
    )

    def find_candidate_groups(batches: Iterator[pa.Array]) -> Iterator[list]:
        for matrix in _iter_matrices(batches):
            is_candidate = (
                pivots.distances(matrix, lifted=True) <= search_radius
            ).astype(np.float32) @ membership > 0
            offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1))).astype(np.int32)
            yield [
                pa.ListArray.from_arrays(
                    offsets, np.nonzero(is_candidate)[1].astype(np.int64)
                )
            ]

    query_parts = _lookup_by_pivot(groups.query_parts, "group")
    data_parts = _lookup_by_pivot(groups.data_parts, "group")

    def partition_and_replicate(
        df: DataFrame,
        part_col: str,
        num_parts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        return df.select(
            "group",
            pmod(xxhash64("vec_id"), num_parts).alias(part_col),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_col),
            lit(part_col == "query_part").alias("is_query"),
            "vec_id",
            "vector",
        )

    grouped_queries = queries.withColumn(
        "group", _lookup_by_pivot(groups.of_cell, "cell")
    )
    candidates = with_computed_columns(
        vectors, col("vector"), find_candidate_groups, "groups array<long>"
    )
    return partition_and_replicate(
        grouped_queries, "query_part", query_parts, "data_part", data_parts
    ).unionByName(
        partition_and_replicate(
            candidates.withColumn("group", explode("groups")),
            "data_part",
            data_parts,
            "query_part",
            query_parts,
        )
    )


def _top_k_in_tile(tile: Columns, k: int) -> list[np.ndarray]:
    order = np.argsort(tile["vec_id"])
    ids = tile["vec_id"][order]
    matrix = np.stack(tile["vector"][order])
    is_query = tile["is_query"][order]
    data_ids = ids[~is_query]
    results = [np.empty((3, 0), np.int64)]
    for query_id, scores in zip(
        ids[is_query], _scores(matrix[is_query], matrix[~is_query])
    ):
        cutoff = (
            np.partition(scores, -(k + 1))[-(k + 1)] if len(scores) > k else _LONG.min
        )
        candidates = np.flatnonzero(scores >= cutoff)
        candidates = candidates[data_ids[candidates] != query_id]
        top_k = candidates[np.argsort(~scores[candidates], kind="stable")[:k]]
        results.append(
            np.stack([np.full(len(top_k), query_id), data_ids[top_k], scores[top_k]])
        )
    return list(np.concatenate(results, axis=1))


def _scores(queries: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each query's exact inner products, using float64 when it is lossless and Python integers otherwise."""
    score_bound = (
        math.prod(
            np.abs(matrix, dtype=np.float64).max(initial=0)
            for matrix in (queries, data)
        )
        * data.shape[1]
    )
    exact_type = np.float64 if score_bound < 2**53 else object
    data_transposed = data.T.astype(exact_type)
    batch_size = max(1, _SCORES_PER_MATMUL // max(1, len(data)))
    for start in range(0, len(queries), batch_size):
        scores = (
            queries[start : start + batch_size].astype(exact_type) @ data_transposed
        )
        yield from (
            scores.clip(_LONG.min, _LONG.max) if exact_type is object else scores
        ).astype(np.int64)


def _iter_matrices(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for vectors in batches:
        for start, end in pairwise(
            [*range(0, len(vectors), _ROWS_PER_MATMUL), len(vectors)]
        ):
            yield _to_matrix(vectors[start:end])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _lookup_by_pivot(table: np.ndarray, index_col: str) -> Column:
    """Look up ``index_col`` in a literal array that holds at most one value per pivot."""
    return from_json(lit(str(table.tolist())), "array<bigint>")[
        col(index_col).cast("int")
    ]
