"""Connected components within groups, computed without materializing all pairs.

Each task processes a bounded block of members and returns a spanning forest, with at most one edge per member. A group
too large for one block is split across several, with a few *pivots* replicated to all of them. Members connected within
their block to the group's main pivot (the one with the largest total member weight) are connected to each other and
need no further comparison; in a large group of duplicates, that is nearly all members. Only the remaining *unmatched*
members ("stray" in column names) are compared with the other blocks, tile by tile. No connections are missed.

Tiling costs O(unmatched * members), so callers can supply a fallback for groups with many unmatched members.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.tasks import Columns, map_groups, materialize_with_metrics
from forecourt.operators.graphs import connected_components
from forecourt.operators.keyed import join_dimension

# Takes a block's members and returns a function that maps a member index to a boolean mask of its neighbors.
Relation = Callable[[Columns], Callable[[int], np.ndarray]]

# Approximate total weight of a group's pivots, as a fraction of the block weight.
_PIVOT_SHARE = 1 / 32
# Groups with more blocks of unmatched members than this use the fallback, if one is provided.
_FEW_STRAY_BLOCKS = 8


def group_layout_aggregates(weight: Column, block_weight: int) -> list[Column]:
    """Return the per-group aggregates required by ``link_within_groups``, for blocks of about ``block_weight``."""
    num_blocks = least(F.count("*"), ceil(F.sum(weight) / block_weight))
    return [
        F.count("*").alias("members"),
        F.min("doc_id").alias("first_id"),
        num_blocks.alias("blocks"),
    ]


def assign_component_groups(edges: DataFrame, id_col: str) -> DataFrame:
    """Return each node id as ``id_col``, with the smallest id in its connected component as ``group``."""
    components = connected_components(edges)
    return (
        components.select("node", "root")
        .union(components.select("root", "root").distinct())
        .toDF(id_col, "group")
    )


def link_within_groups(
    members: DataFrame,
    relation: Relation,
    weight: Column,
    block_weight: int,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as ``relation`` within each group.

    ``members`` must have ``group``, ``doc_id``, ``size``, a binary ``content`` and the ``group_layout_aggregates``
    columns. ``fallback_linker`` computes the edges for groups with many unmatched members. It can assume that members
    with the same ``follows`` value are already connected.
    """

    def link_block(block: Columns) -> list[np.ndarray]:
        ids, is_pivot = block["doc_id"], block["is_pivot"]
        roots = _find_component_roots(ids, relation(block), np.ones(len(ids), bool))
        min_pivot_by_root: dict[int, int] = {}
        for pivot, root in sorted(
            zip(ids[is_pivot].tolist(), roots[is_pivot].tolist())
        ):
            min_pivot_by_root.setdefault(root, pivot)
        representatives = np.array(
            [min_pivot_by_root.get(root, root) for root in roots.tolist()]
        )
        content = np.where(block["may_stray"], block["content"], None)
        return [
            block["group"],
            block["block"],
            block["blocks"],
            ids,
            block["size"],
            roots,
            representatives,
            content,
        ]

    def link_tile(tile: Columns) -> list[np.ndarray]:
        ids = tile["doc_id"]
        roots = _find_component_roots(ids, relation(tile), tile["asks"])
        return [ids[ids != roots], roots[ids != roots]]

    schema = "group long, block long, blocks long, doc_id long, size long, root long, follows long, content binary"
    linked, metrics = materialize_with_metrics(
        map_groups(_assign_blocks(members), ["group", "block"], link_block, schema),
        split=F.count("content"),
    )
    edges = linked.filter("doc_id <> root").select(
        col("doc_id").alias("a"), col("root").alias("b")
    )
    if not metrics["split"]:
        return edges
    multi_block_members = linked.dropna(subset="content")
    use_fallback = (col("stray_blocks") > _FEW_STRAY_BLOCKS) & lit(
        fallback_linker is not None
    )
    groups, metrics = materialize_with_metrics(
        _find_groups_with_unmatched(multi_block_members, weight, block_weight),
        crowded=count_if(use_fallback),
        others=count_if(~use_fallback),
    )
    if metrics["others"]:
        tiles = _build_unmatched_tiles(
            join_dimension(multi_block_members, groups.filter(~use_fallback), "group")
        )
        edges = edges.union(
            map_groups(
                tiles, ["group", "block", "stray_block"], link_tile, "a long, b long"
            )
        )
    if metrics["crowded"]:
        edges = edges.union(
            fallback_linker(
                join_dimension(
                    multi_block_members, groups.filter(use_fallback), "group"
                )
            )
        )
    return edges


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to a block, and replicate the pivots to all blocks of their group."""
    num_blocks = col("blocks")
    block_id = pmod(xxhash64("doc_id", "group"), num_blocks)
    is_sampled = pmod(xxhash64("group", "doc_id"), ceil(num_blocks / _PIVOT_SHARE)) == 0
    is_pivot = is_sampled | (col("doc_id") == col("first_id"))
    assigned = members.withColumn(
        "block",
        explode(when(is_pivot, _index_range(num_blocks)).otherwise(array(block_id))),
    )
    flags = [
        is_pivot.alias("is_pivot"),
        ((num_blocks > 1) & (col("block") == block_id)).alias("may_stray"),
    ]
    return assigned.select(
        "group", "block", "blocks", "doc_id", "size", "content", *flags
    )


def _find_groups_with_unmatched(
    members: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    component_weights = members.groupBy("group", "follows").agg(
        F.sum(weight).alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(struct("weight", "follows"))["follows"].alias("main_pivot"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("stray_blocks"),
    )
    return groups.filter("stray_blocks > 0")


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a group's unmatched members with every block of the full group."""
    unmatched = members.filter("follows <> main_pivot").withColumns(
        {"stray_block": pmod(xxhash64("doc_id"), "stray_blocks"), "asks": lit(True)}
    )
    queries = unmatched.withColumn("block", explode(_index_range(col("blocks"))))
    candidates = members.withColumn(
        "stray_block", explode(_index_range(col("stray_blocks")))
    )
    tiles = queries.unionByName(candidates.withColumn("asks", lit(False)))
    return tiles.select(
        "group", "block", "stray_block", "asks", "doc_id", "size", "content"
    )


def _find_component_roots(
    ids: np.ndarray, get_neighbors: Callable[[int], np.ndarray], asks: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each member's component, querying neighbors only for members flagged in ``asks``.

    If all members are flagged, the largest component is skipped, since its remaining edges are found from the other end.
    """
    roots = ids.copy()
    pending = asks.copy()
    skipped = np.zeros(len(ids), bool)
    while len(query_indices := np.flatnonzero(pending & ~skipped)):
        index = query_indices[0]
        pending[index] = False
        neighbor_roots = roots[get_neighbors(index) & (roots != roots[index])]
        if len(neighbor_roots):
            in_component = np.isin(
                roots, np.append(neighbor_roots, roots[index]), kind="sort"
            )
            roots[in_component] = roots[in_component].min()
            if asks.all() and in_component.sum() > skipped.sum():
                skipped = in_component
    return roots


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)
