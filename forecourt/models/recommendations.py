"""Car model recommendations for each buyer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence, some

from forecourt.defaults import TRAINING_CUTOFF
from forecourt.operators.keyed import top_k_per_group
from forecourt.operators.ordered import running_row_number, with_running_aggregates
from forecourt.operators.sales import enrich_orders_with_product, build_sale_lines
from forecourt.session import get_shuffle_partitions
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize, materialize_measured

# Prior weight of shop-wide make popularity, expressed as a number of buyer purchases.
_PRIOR_PURCHASES = 3.0


def model_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    top_k: int = 5
) -> DataFrame:
    """Recommend the ``top_k`` car models for each buyer, excluding those they bought before ``cutoff``.

    Buyers tend to repurchase the same makes. A model's score is the buyer's affinity for its make times the
    model's share of that make's buyers. Affinity is the buyer's purchase count smoothed with a shop-wide prior.

    Within a make, and across all makes a buyer never bought, the ranking is the same for everyone. If a
    buyer owns n models in such a ranking, their recommendations are among its first n + ``top_k``. Only those
    candidates are scored, which gives the exact result without a cross join of buyers and models.
    """
    shop = open_shop(spark, data_dir)
    orders = enrich_orders_with_product(shop, "make", "model").dropna(
        subset=["make", "model"]
    )
    grouped_sales = build_sale_lines(
        shop, orders.filter(col("order_date") < cutoff)
    ).groupBy("user_id", "make", "model")
    owned_models, metrics = materialize_measured(
        grouped_sales.agg(count("*").alias("purchases")), rows=count("*")
    )
    buyer_make_counts = materialize(
        owned_models.groupBy("user_id", "make").agg(
            F.sum("purchases").alias("purchases"), count("*").alias("owned")
        )
    )
    models = owned_models.groupBy("make", "model").agg(count("*").alias("buyers"))
    models = materialize(
        models.join(
            models.groupBy("make").agg(F.sum("buyers").alias("make_buyers")), "make"
        )
    )

    # Rows per buyer are bounded by twice the catalogue size, so the remaining steps can share one shuffle by buyer.
    candidates = _get_top_models(
        buyer_make_counts, models, ["make"], top_k
    ).unionByName(
        _get_top_models(
            buyer_make_counts.withColumn("purchases", lit(0)), models, [], top_k
        )
    )
    affinity = (
        col("purchases") + _PRIOR_PURCHASES * col("make_buyers") / metrics["rows"]
    )
    scored = (
        candidates.select(
            "user_id",
            "make",
            "model",
            (affinity * col("buyers") / col("make_buyers")).alias("score"),
        )
        .unionByName(owned_models.drop("purchases"), allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id", "make", "model")
        .agg(
            F.max("score").alias("score"), some(col("score").isNull()).alias("is_owned")
        )
        .filter(~col("is_owned"))
    )
    recommendations = top_k_per_group(
        scored, ["user_id"], [desc("score"), "make", "model"], top_k, rank="pick_no"
    )
    return recommendations.select("user_id", "pick_no", "make", "model")


def _get_top_models(
    buyer_make_counts: DataFrame,
    models: DataFrame,
    group_cols: Sequence[str],
    top_k: int,
) -> DataFrame:
    """Return enough of the most popular models per buyer and group to include ``top_k`` the buyer doesn't own."""
    ranked = materialize(
        with_running_aggregates(
            models,
            group_cols,
            [-col("buyers"), "make", "model"],
            place=running_row_number(),
        )
    )
    rank_limits = buyer_make_counts.groupBy("user_id", *group_cols).agg(
        (F.sum("owned") + top_k).alias("depth"), F.sum("purchases").alias("purchases")
    )
    # Repartition by buyer before the explode; AQE would size tasks from the much smaller input.
    repartitioned = rank_limits.repartition(
        get_shuffle_partitions(buyer_make_counts.sparkSession), "user_id"
    )
    candidate_ranks = repartitioned.withColumn(
        "place", explode(sequence(lit(1), "depth"))
    )
    return candidate_ranks.join(ranked, [*group_cols, "place"])
