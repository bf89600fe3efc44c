"""Test that the skew-resistant operators match naive implementations and balance rows across partitions."""

import statistics
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from forecourt.operators.allocation import allocate
from forecourt.operators.cooccurrence import count_cooccurrences
from forecourt.operators.graphs import connected_components, page_rank
from forecourt.operators.keyed import join_dimension
from forecourt.operators.ordered import (
    assign_ids,
    last_non_null,
    running_min,
    running_max,
    running_row_number,
    previous_value,
    with_running_aggregates,
    total,
)
from forecourt.operators.quantiles import compute_exact_medians
from forecourt.session import session_settings
from tests.brute_force import (
    find_connected_components,
    power_iteration,
    allocate_sequentially,
)
from tests.comparison import to_sorted_rows
from tests.tables import make_df

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third with key 1, a third with a null key and the rest in small groups."""
    return spark.range(30_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 1000 END AS key",
        "IF(id % 11 = 0, NULL, timestamp_micros(hash(id) % 5000)) AS time",
        "IF(id % 5 = 0, NULL, hash(id, 1) % 100) AS value",
        "IF(id % 2003 = 0, id, NULL) AS rare",
    )


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy("time", "id")
    expected = skewed.withColumns(
        {
            "place": row_number().over(window),
            "sum": coalesce(F.sum("value").over(window), lit(0)),
            "high": F.max("rare").over(window),
            "low": F.min("rare").over(window),
            "known": last("rare", ignorenulls=True).over(window),
            "before": lag("value").over(window),
        }
    )
    aggregates = {
        "place": running_row_number(),
        "sum": total("value"),
        "high": running_max("rare"),
        "low": running_min("rare"),
    }
    actual = with_running_aggregates(
        skewed,
        by,
        ["time", "id"],
        **aggregates,
        known=last_non_null("rare"),
        before=previous_value("value"),
    )
    assert to_sorted_rows(actual) == to_sorted_rows(expected)


def test_running_aggregates_distribute_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert (
            max_partition_share(
                with_running_aggregates(
                    skewed, ["key"], ["id"], place=running_row_number()
                )
            )
            < 0.15
        )


def test_assigned_ids_are_consecutive_and_start_after_max_id(spark):
    df = make_df(spark, [(2, 5), (1, 9), (2, -1)], "load long, line long")
    assert to_sorted_rows(assign_ids(df, ["load", "line"], a=2**53, b=None)) == [
        (1, 9, 2**53 + 1, 1),
        (2, -1, 2**53 + 2, 2),
        (2, 5, 2**53 + 3, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_dimension_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, skewed, how
):
    dimension = spark.range(900).selectExpr("id AS key", "id * 2 AS attribute")
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        salted = join_dimension(skewed, dimension, "key", how)
        assert to_sorted_rows(salted) == to_sorted_rows(
            skewed.join(dimension, "key", how)
        )
        assert max_partition_share(salted) < 0.2


def test_medians_are_exact_with_ties_and_hot_key(spark):
    rng = Random(1)
    groups = {
        0: [rng.random() for _ in range(25_000)],
        1: [2.0],
        2: [1.0, 1.0, 3.0, 3.0],
        3: [1.0, 5.0, 5.0, 9.0],
    }
    groups |= {
        key: [float(rng.randint(1, 4)) for _ in range(key)] for key in range(4, 30)
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        "key long, value double",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert to_sorted_rows(compute_exact_medians(df, "key", "value")) == expected


def test_allocate_matches_sequential_allocation(spark):
    rng = Random(2)
    stock_levels = {1: 300, 2: 0, 3: 7, 4: 2**31 - 1, 5: 90}
    orders = [
        (order_id, 1, rng.choice([2, 3, 7, 160, 299, 400]))
        for order_id in range(0, 50_000, 2)
    ]
    orders += [
        (order_id, rng.randint(2, 4), rng.choice([1, 5, 2**30, 2**31 - 1]))
        for order_id in range(1, 200, 2)
    ]
    # Each large order just exceeds the remaining stock, so stopping at the first rejection would cost one pass each.
    orders += [(60_000 + i, 5, 1 if i % 2 == 0 else 90 - i // 2) for i in range(170)]
    rows = [(*row, stock_levels[row[1]]) for row in orders]
    allocated = allocate(
        make_df(
            spark, rows, "order_id long, inventory_id long, quantity int, stock int"
        ),
        small_stock=16,
    )
    assert to_sorted_rows(allocated) == allocate_sequentially(rows)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((1500, node) for node in range(1000, 2000)),
        (-1, -1),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        to_sorted_rows(connected_components(make_df(spark, edges, "a long, b long")))
        == expected
    )


def test_page_rank_matches_power_iteration_with_dangling_nodes(spark):
    nodes = list(range(6))
    weights = {(0, 1): 3, (0, 2): 1, (1, 0): 1, (2, 3): 2, (4, 3): 1}
    edges = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores = page_rank(spark.range(6).toDF("node"), edges, iterations=7)
    assert dict(to_sorted_rows(scores)) == pytest.approx(
        power_iteration(nodes, weights, 7), rel=1e-12
    )


@pytest.mark.parametrize("min_owners", [1, 3])
def test_cooccurrences_match_brute_force_pair_counts(spark, min_owners):
    rng = Random(4)
    baskets = [
        rng.sample(range(40), size) for size in [40, 35, 30, 30, 1, 1, *[2, 3, 5] * 8]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    owner_items = make_df(
        spark,
        [(owner, item) for owner, basket in enumerate(baskets) for item in basket],
        "owner long, item long",
    )
    expected = sorted(
        (*pair, owner_count)
        for pair, owner_count in pair_counts.items()
        if owner_count >= min_owners
    )
    assert (
        to_sorted_rows(count_cooccurrences(owner_items, min_owners, tile_items=4))
        == expected
    )
