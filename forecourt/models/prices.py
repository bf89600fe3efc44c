"""Car price prediction from make, model, category and year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    regr_slope,
    struct,
    when,
)

from forecourt.defaults import TRAINING_CUTOFF
from forecourt.operators.keyed import join_dimension
from forecourt.operators.sales import priced_orders
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize, materialize_measured

# Grouping levels from coarse to fine. Each level fits the residuals of the previous ones.
_LEVELS = (
    ("category",),
    ("make",),
    ("make", "model"),
    ("make", "model", "category", "model_year"),
)

# Products are weighted by order count, capped at this value so that a best seller doesn't dominate its make.
_FULL_WEIGHT = 5
_SHRINKAGE = 0.5


def predict_product_prices(products: DataFrame, train_orders: DataFrame) -> DataFrame:
    """Return a ``predicted_price`` for every product, fitted on the ``unit_price`` of ``train_orders``.

    The model is multiplicative, so it is fitted on log prices. Orders are aggregated to a median per
    product, which is robust to mistyped totals. Model year is a linear term. Each level then adds its
    groups' mean residual, shrunk toward zero for groups with little data. Unseen attribute values
    therefore fall back to the coarser levels.
    """
    medians = train_orders.groupBy("product_id").agg(
        percentile_approx(log("unit_price"), 0.5, 1000).alias("log_price"),
        least(count("*"), lit(_FULL_WEIGHT)).alias("weight"),
    )
    train_year = when(col("log_price").isNotNull(), col("model_year"))
    estimates, global_stats = materialize_measured(
        products.select("product_id", *_LEVELS[-1]).join(medians, "product_id", "left"),
        mean=avg("log_price"),
        slope=regr_slope("log_price", "model_year"),
        mean_year=avg(train_year),
        first_year=F.min(train_year),
        last_year=F.max(train_year),
    )
    imputed_year = coalesce("model_year", lit(global_stats["mean_year"]))
    clipped_year = greatest(
        least(imputed_year, lit(global_stats["last_year"])),
        lit(global_stats["first_year"]),
    )
    year_effect = coalesce(
        (clipped_year - global_stats["mean_year"]) * global_stats["slope"], lit(0.0)
    )
    estimates = estimates.withColumn(
        "estimate", year_effect + (global_stats["mean"] or 0.0)
    )

    mean_residual = F.sum((col("log_price") - col("estimate")) * col("weight")) / (
        F.sum("weight") + _SHRINKAGE
    )
    for level in _LEVELS:
        keyed = estimates.withColumn("group", struct(*level))
        corrections = keyed.groupBy("group").agg(
            coalesce(mean_residual, lit(0.0)).alias("correction")
        )
        corrected = join_dimension(keyed, corrections, "group").withColumn(
            "estimate", expr("estimate + correction")
        )
        estimates = materialize(corrected.select(*estimates.columns))
    return estimates.select("product_id", exp("estimate").alias("predicted_price"))


def price_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff`` and return actual and predicted prices for orders on or after it."""
    shop = open_shop(spark, data_dir)
    orders = materialize(priced_orders(shop))
    predictions = predict_product_prices(
        shop.products, orders.filter(col("order_date") < cutoff)
    )
    holdout_orders = join_dimension(
        orders.filter(col("order_date") >= cutoff), predictions, "product_id"
    )
    return holdout_orders.select(
        "order_id", "product_id", "unit_price", "predicted_price"
    )
