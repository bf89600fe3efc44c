"""Loyalty reports: purchase transitions and co-purchase analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least, struct

from forecourt.operators.cooccurrence import count_cooccurrences
from forecourt.operators.graphs import page_rank
from forecourt.operators.keyed import join_dimension
from forecourt.operators.ordered import previous_value, with_running_aggregates
from forecourt.operators.sales import (
    get_car_models,
    filter_dated_orders,
    enrich_orders_with_product,
    build_sale_lines,
)
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize
from forecourt.sources.shop import Shop


def get_purchase_transitions(
    shop: Shop, orders: DataFrame, item_column: str
) -> DataFrame:
    """Return ``item_column`` as ``source`` and ``target`` for each pair of consecutive purchases by a ``user_id``.

    A purchase is a dated order that the buyer paid for, counted once regardless of its number of details.
    """
    payers = shop.details.select("order_id", "user_id").distinct()
    purchases = materialize(
        build_sale_lines(shop, filter_dated_orders(orders), payers).select(
            "user_id", "order_date", "order_id", item_column
        )
    )
    transitions = with_running_aggregates(
        purchases,
        ["user_id"],
        ["order_date", "order_id"],
        source=previous_value(item_column),
    )
    return transitions.dropna(subset="source").select(
        "user_id", "source", col(item_column).alias("target")
    )


def make_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure brand loyalty as the count and share of transitions between makes in consecutive purchases."""
    shop = open_shop(spark, data_dir)
    transitions = get_purchase_transitions(
        shop, enrich_orders_with_product(shop, "make").dropna(subset="make"), "make"
    )
    counts = transitions.groupBy(
        col("source").alias("from_make"), col("target").alias("to_make")
    ).agg(count("*").alias("moves"), count_distinct("user_id").alias("buyers"))
    return counts.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_make"))
    )


def next_purchase_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Rank all products by weighted PageRank over the purchase transition graph, excluding self-loops."""
    shop = open_shop(spark, data_dir)
    transitions = get_purchase_transitions(
        shop, enrich_orders_with_product(shop), "product_id"
    ).filter(col("source") != col("target"))
    edges = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    products = shop.products.select(col("product_id").alias("node"))
    return page_rank(products, edges, iterations).withColumnRenamed(
        "node", "product_id"
    )


def models_bought_together(
    spark: SparkSession, data_dir: str, *, min_buyers: int = 3
) -> DataFrame:
    """Return the pairs of car models with at least ``min_buyers`` buyers in common, and each pair's lift."""
    shop = open_shop(spark, data_dir)
    models = materialize(get_car_models(shop))
    lines = build_sale_lines(
        shop,
        join_dimension(
            shop.orders, models.select("product_id", "model_id"), "product_id"
        ),
    )
    buyer_models = materialize(
        lines.select(
            col("user_id").alias("owner"), col("model_id").alias("item")
        ).distinct()
    )
    total_buyers = buyer_models.agg(count_distinct("owner")).scalar()

    model_names = models.select(col("product_id").alias("item"), "make", "model")
    frequent_items = (
        buyer_models.groupBy("item")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= min_buyers)
    )
    model_lookup = materialize(
        frequent_items.join(model_names, "item").select(
            "item", struct("make", "model", "buyers").alias("car")
        )
    )

    pairs = count_cooccurrences(
        join_dimension(buyer_models, model_lookup.select("item"), "item"), min_buyers
    )
    for side in "ab":
        pairs = pairs.join(
            model_lookup.toDF(f"item_{side}", f"car_{side}"), f"item_{side}"
        )
    a = least("car_a", "car_b")
    b = greatest("car_a", "car_b")
    return pairs.select(
        a["make"].alias("make_a"),
        a["model"].alias("model_a"),
        b["make"].alias("make_b"),
        b["model"].alias("model_b"),
        col("owners").alias("buyers_both"),
        a["buyers"].alias("buyers_a"),
        b["buyers"].alias("buyers_b"),
        (
            col("owners").cast("double")
            * total_buyers
            / (a["buyers"].cast("double") * b["buyers"])
        ).alias("lift"),
    )
