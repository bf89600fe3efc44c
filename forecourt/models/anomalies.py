"""Anomaly scoring for sales, used to prioritize manual review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    log2,
    percentile_approx,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from forecourt.operators.keyed import join_dimension, with_group_aggregates
from forecourt.operators.sales import get_buyer_countries
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize, materialize_measured
from forecourt.sources.shop import Shop

SIGNALS = ("price", "quantity", "payment", "history")

_SALE_COLUMNS = (
    "detail_id",
    "order_id",
    "user_id",
    "product_id",
    "quantity",
    "total",
    "payment",
)

# Standard deviation floors: about 10% for a product's prices and about 25% for a buyer's amounts.
_MIN_PRICE_SPREAD = 0.1
_MIN_AMOUNT_SPREAD = 0.25

# Grouping levels for price baselines, from coarse to fine. The product itself is the final level.
_PRICE_LEVELS = {"make_id": ("make",), "model_id": ("make", "model", "category")}

# Prior weight of the parent level's baseline price, expressed as a number of orders.
_PRIOR_ORDERS = 0.5

# Prior weight of the shop-wide mean amount, expressed as a number of buyer purchases.
_PRIOR_PURCHASES = 3

# Score for a sale with no valid unit price: a zero amount, a zero quantity, or a refund on a purchase.
_MISSING_PRICE_SURPRISAL = 8.0


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four anomaly scores per sale line, along with their sum ``score`` and the ``main_reason``.

    * ``price_score``: the order's unit price compared with other orders for the same product, falling back
      to its model and make when there are few.
    * ``quantity_score``: the rarity of the quantity's bucket.
    * ``payment_score``: the rarity of the payment method in the buyer's country.
    * ``history_score``: the amount compared with the buyer's other purchases.

    Each is a negative log-likelihood relative to the most likely value, so 0 means nothing unusual and
    the four scores share a scale and can be summed.
    """
    shop = open_shop(spark, data_dir)
    lines, global_stats = materialize_measured(
        _build_line_features(shop),
        amount=avg(_log_amount()),
        amount_spread=stddev_pop(_log_amount()),
        price=avg(_log_price()),
        price_spread=stddev_pop(_log_price()),
    )
    global_stats = {name: value or 0.0 for name, value in global_stats.items()}

    # Lines are shuffled by product, then by buyer. Reduce the price baselines to a score between the shuffles.
    price_z_score = (_log_price() - col("usual_price")) / greatest(
        "spread", lit(_MIN_PRICE_SPREAD)
    )
    price_scored = _with_price_baselines(
        lines, global_stats["price"], global_stats["price_spread"]
    ).select(
        *_SALE_COLUMNS,
        "amount",
        coalesce(_surprisal(price_z_score), lit(_MISSING_PRICE_SURPRISAL)).alias(
            "price_score"
        ),
    )

    countries = materialize(get_buyer_countries(shop))
    country_default = {"country": ""}
    history_aggs = {"purchases": count("*"), "log_amounts": F.sum(_log_amount())}
    enriched = with_group_aggregates(
        price_scored, "user_id", history_aggs, countries, "left", groups_like=lines
    )
    enriched = (
        enriched.dropna(subset="user_id")
        .fillna(country_default)
        .withColumn("size_class", _quantity_bucket())
    )
    quantity_buckets = lines.select(_quantity_bucket().alias("size_class"))
    payments = join_dimension(
        lines.select("detail_id", "user_id", "payment"), countries, "user_id", "left"
    ).fillna(country_default)
    for join_keys, source_df, rarity_scores in (
        (
            ["size_class"],
            quantity_buckets,
            _compute_rarity(quantity_buckets, "size_class", [], "quantity_score"),
        ),
        (
            ["country", "payment"],
            payments,
            _compute_rarity(payments, "payment", ["country"], "payment_score"),
        ),
    ):
        enriched = join_dimension(
            enriched, materialize(rarity_scores), join_keys, keys_like=source_df
        )

    smoothed_amount_sum = (
        col("log_amounts") - _log_amount() + _PRIOR_PURCHASES * global_stats["amount"]
    )
    baseline_amount = smoothed_amount_sum / (col("purchases") - 1 + _PRIOR_PURCHASES)
    amount_z_score = (_log_amount() - baseline_amount) / max(
        global_stats["amount_spread"], _MIN_AMOUNT_SPREAD
    )
    scored = enriched.withColumn("history_score", _surprisal(amount_z_score))

    scores = {signal: col(f"{signal}_score") for signal in SIGNALS}
    top_signal = greatest(
        *(
            struct(score.alias("score"), lit(signal).alias("signal"))
            for signal, score in scores.items()
        )
    )
    return scored.select(
        *_SALE_COLUMNS,
        *scores.values(),
        sum(scores.values()).alias("score"),
        top_signal["signal"].alias("main_reason"),
    )


def _build_line_features(shop: Shop) -> DataFrame:
    """Build the scoring features for each sale line. Prices use the order total, so split payments look normal.

    String labels and logarithms are omitted because they would dominate the size of every shuffle.
    """
    orders = join_dimension(
        shop.orders.drop("order_date"), _price_groups(shop), "product_id", "left"
    )
    order_aggs = {"amount": F.sum("total"), "first_id": F.min("detail_id")}
    return with_group_aggregates(shop.details, "order_id", order_aggs, orders).select(
        *_SALE_COLUMNS,
        *_PRICE_LEVELS,
        "amount",
        (col("detail_id") == col("first_id")).alias("is_first"),
    )


def _price_groups(shop: Shop) -> DataFrame:
    """Map each product to a group id per level, defined as the lowest product id in the group.

    The id is null when all of the level's labels are null, as it is for an unknown product.
    """
    products = shop.products
    for level, label_cols in _PRICE_LEVELS.items():
        labels = when(coalesce(*label_cols).isNotNull(), struct(*label_cols))
        labelled = shop.products.withColumn("labels", labels)
        groups = labelled.groupBy("labels").agg(F.min("product_id").alias(level))
        products = join_dimension(
            products.withColumn("labels", labels),
            groups,
            "labels",
            "left",
            keys_like=labelled,
        )
    return materialize(products.select("product_id", *_PRICE_LEVELS))


def _with_price_baselines(
    lines: DataFrame, global_mean: float, global_stddev: float
) -> DataFrame:
    """Add leave-one-out estimates of ``usual_price`` and its ``spread``, on a log scale."""
    order_log_price = when(col("is_first"), _log_price())
    q1, lower_median, upper_median, q3 = (col("quantiles")[index] for index in range(4))
    leave_one_out_median = when(_log_price() >= upper_median, lower_median).otherwise(
        upper_median
    )

    def shrink_to_prior(
        prior_col: str, estimate: Column, sample_size: Column
    ) -> Column:
        weighted_mean = (_PRIOR_ORDERS * col(prior_col) + sample_size * estimate) / (
            _PRIOR_ORDERS + sample_size
        )
        return when(sample_size > 0, weighted_mean).otherwise(col(prior_col))

    baselines = {
        "usual_price": shrink_to_prior(
            "usual_price", leave_one_out_median, col("orders") - 1
        ),
        # A normal distribution's IQR is 1.349 standard deviations. With four orders, one outlier can be a quartile.
        "spread": shrink_to_prior("spread", (q3 - q1) / 1.349, col("orders") - 4),
    }
    quantiles = percentile_approx(order_log_price, [0.25, 0.499, 0.501, 0.75], 1000)
    price_aggs = (count(order_log_price).alias("orders"), quantiles.alias("quantiles"))

    # Drop the group ids from the lines before the join; the per-product statistics restore them.
    by_product = lines.withColumn("product", struct("product_id")).drop("product_id")
    product_stats = by_product.groupBy("product").agg(
        struct(*price_aggs).alias("own_prices"),
        *(F.min(level).alias(level) for level in _PRICE_LEVELS),
    )
    enriched = join_dimension(
        by_product.drop(*_PRICE_LEVELS), materialize(product_stats), "product"
    ).withColumns({"usual_price": lit(global_mean), "spread": lit(global_stddev)})
    for level in _PRICE_LEVELS:
        keyed = lines.withColumn("group", struct(level))
        group_stats = keyed.groupBy("group").agg(*price_aggs)
        joined = join_dimension(
            enriched.withColumn("group", struct(level)),
            materialize(group_stats),
            "group",
            keys_like=keyed,
        )
        enriched = joined.withColumns(baselines).drop(*group_stats.columns)
    return (
        enriched.select("*", "product.*", "own_prices.*")
        .withColumns(baselines)
        .select(*lines.columns, *baselines)
    )


def _compute_rarity(
    lines: DataFrame, value_col: str, group_cols: list[str], output_col: str
) -> DataFrame:
    """Score each value as ``log(max_count / count)``, relative to the most frequent value in its group."""
    counts = lines.groupBy(*group_cols, value_col).count()
    max_count = (
        F.max("count").over(Window.partitionBy(*group_cols))
        if group_cols
        else counts.agg(F.max("count")).scalar()
    )
    return counts.select(
        *group_cols, value_col, log(max_count / col("count")).alias(output_col)
    )


def _log_price() -> Column:
    return log(try_divide("amount", "quantity"))


def _log_amount() -> Column:
    return log1p(F.abs("amount"))


def _quantity_bucket() -> Column:
    """Bucket quantities by powers of two (0, 1, 2-3, 4-7, ...), with negative buckets for returns."""
    quantity = coalesce("quantity", lit(0)).cast("double")
    return (signum(quantity) * ceil(log2(F.abs(quantity) + 1))).cast("int")


def _surprisal(z_score: Column) -> Column:
    """Return the surprisal under a Student's t-distribution with four degrees of freedom.

    The heavy tails keep any one signal from dominating the total score.
    """
    return 2.5 * log1p(z_score * z_score / 4)
