"""Graph algorithms built on iterative joins. Results are checkpointed every few steps, so executor loss is cheap."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, some, when

from forecourt.operators.keyed import (
    HotKeys,
    find_hot_keys,
    sample_for_skew,
    join_dimension,
    salted_join,
)
from forecourt.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``a`` and ``b``.

    The root is the smallest node in the component and has no row of its own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step increases the edge count, and a chain of n nodes takes about log n iterations.
    """
    edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_unpivot_endpoints(sample_for_skew(edges)), ["id"])
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from edges with ``source``, ``target`` and ``weight``.

    Each iteration distributes the teleport mass and the mass of dangling nodes evenly over all nodes. That
    amount is a global aggregate, which would force an action after every iteration. Instead, one unit of mass
    per node is propagated along the edges. The final scores are a weighted sum of the propagation steps, with
    weights derived from the total mass remaining after each step.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = materialize(
        join_dimension(edges, out_weights, "source").select(
            col("source").alias("node"),
            "target",
            (damping * col("weight") / col("outflow")).alias("share"),
        )
    )

    mass = nodes.select("node", lit(1.0).alias("amount"))
    checkpoints = [mass.withColumn("step", lit(0))]
    for start in range(1, iterations + 1, _CHECKPOINT_INTERVAL):
        steps = range(start, min(start + _CHECKPOINT_INTERVAL, iterations + 1))
        step_dfs = []
        for step in steps:
            contributions = transitions.join(mass.hint("shuffle_hash"), "node")
            mass = contributions.groupBy(col("target").alias("node")).agg(
                F.sum(col("amount") * col("share")).alias("amount")
            )
            step_dfs.append(mass.withColumn("step", lit(step)))
        checkpoints.append(
            materialize(
                reduce(DataFrame.union, step_dfs).filter(col("node").isNotNull())
            )
        )
        mass = checkpoints[-1].filter(col("step") == steps[-1]).drop("step")

    all_steps = reduce(DataFrame.union, checkpoints)
    mass_by_step = dict(all_steps.groupBy("step").sum("amount").collect())
    weights = lit(
        _compute_teleport_scores(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
        )[::-1]
    )
    return all_steps.groupBy("node").agg(
        F.sum(col("amount") * weights[col("step")]).alias("score")
    )


def _compute_teleport_scores(mass_by_step: list[float]) -> list[float]:
    """Return the score to add to every node in each iteration so that all scores sum to 1."""
    scores: list[float] = []
    for _ in mass_by_step:
        propagated_mass = sum(
            score * mass for score, mass in zip(reversed(scores), mass_by_step[1:])
        )
        scores.append((1 - propagated_mass) / max(mass_by_step[0], 1))
    return scores


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return salted_join(edges, min_neighbours, ["root"], hot_keys, "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    new_edges = salted_join(edges, min_neighbours, ["node"], hot_keys).select(
        new_node.alias("node"), col("lowest").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    degrees = (
        _unpivot_endpoints(edges)
        .groupBy("id")
        .agg(some(col("role") == "node").alias("links_down"), count("*").alias("links"))
    )
    return degrees.filter(col("links_down") & (col("links") > 1)).isEmpty()


def _unpivot_endpoints(edges: DataFrame) -> DataFrame:
    return edges.unpivot([], ["node", "root"], "role", "id")
