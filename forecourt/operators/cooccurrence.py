"""Item co-occurrence counts for skewed data, where a few owners have nearly every item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forecourt.sources.scratch import materialize

_TILE_ITEMS = 256


def count_cooccurrences(
    owner_items: DataFrame, min_owners: int, tile_items: int = _TILE_ITEMS
) -> DataFrame:
    """Return exact counts of common ``owners`` for pairs ``item_a < item_b`` that have at least ``min_owners``.

    ``owner_items`` has one row per numeric ``owner`` and numeric ``item``, and is scanned several times.

    The largest ``min_owners - 1`` baskets are never exploded into pairs. They can't reach the threshold
    on their own, so they are only looked up for candidate pairs generated by other owners. Other large
    baskets are split into tiles of about ``tile_items`` squared pairs, which are distributed across the
    cluster, and each task pre-aggregates its pair counts before the shuffle.
    """
    basket_sizes = materialize(
        owner_items.groupBy("owner")
        .agg(count("*").alias("items"))
        .filter(col("items") > 1)
    )
    top_owners = [
        row.owner
        for row in basket_sizes.orderBy(desc("items"), "owner").take(min_owners - 1)
    ]
    is_top_owner = col("owner").isin(top_owners)

    pair_counts = (
        _generate_tiled_pairs(
            owner_items.join(basket_sizes.filter(~is_top_owner), "owner"), tile_items
        )
        .groupBy("item_a", "item_b")
        .count()
    )
    top_owners_by_item = (
        owner_items.filter(is_top_owner)
        .groupBy("item")
        .agg(collect_list("owner").alias("holders"))
    )
    for side in "ab":
        pair_counts = pair_counts.join(
            top_owners_by_item.toDF(f"item_{side}", f"holders_{side}"),
            f"item_{side}",
            "left",
        )

    owner_count = col("count") + coalesce(
        array_size(array_intersect("holders_a", "holders_b")), lit(0)
    )
    return pair_counts.select("item_a", "item_b", owner_count.alias("owners")).filter(
        col("owners") >= min_owners
    )


def _generate_tiled_pairs(owner_items: DataFrame, tile_items: int) -> DataFrame:
    """Generate each owner's item pairs, replicating each item to all tiles in its hash bucket's row and column."""
    num_buckets = ceil(col("items") / tile_items)
    bucketed = owner_items.withColumn("own", pmod(xxhash64("item"), num_buckets))
    replicated = bucketed.withColumn(
        "other", explode(sequence(lit(0), num_buckets - 1))
    )
    item_bucket = col("own")
    other_bucket = col("other")
    tiles = replicated.groupBy(
        "owner",
        least(item_bucket, other_bucket).alias("row"),
        greatest(item_bucket, other_bucket).alias("column"),
    ).agg(
        collect_list(when(item_bucket <= other_bucket, col("item"))).alias("row_items"),
        collect_list(when(item_bucket >= other_bucket, col("item"))).alias(
            "column_items"
        ),
    )
    return (
        tiles.withColumn("first", explode("row_items"))
        .withColumn("second", explode("column_items"))
        .filter((col("row") != col("column")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("item_a"),
            greatest("first", "second").alias("item_b"),
        )
    )
