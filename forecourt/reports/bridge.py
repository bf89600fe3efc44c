"""Month-over-month revenue bridge (price-volume analysis)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, trunc, unix_date, when

from forecourt.functions.sales import sum_or_zero
from forecourt.operators.sales import filter_dated_orders
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize_measured
from forecourt.sources.shop import Shop


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change from ``previous_revenue`` to ``revenue`` per month and make.

    Products sold in both months contribute a ``volume_effect`` (the change in units at the previous price) and a
    ``price_effect`` (the remainder). Products sold in only one month add ``new_revenue`` or subtract
    ``lost_revenue``. Only paid orders with a date and a positive quantity are included. The shop's first month is
    omitted because it has no prior month to compare with.
    """
    shop = open_shop(spark, data_dir)
    month = unix_date("order_month")
    sales, month_range = materialize_measured(
        _aggregate_monthly_sales(shop), first=F.min(month), last=F.max(month)
    )
    previous_sales = sales.withColumn(
        "order_month", add_months("order_month", 1)
    ).withColumnsRenamed({"units": "previous_units", "revenue": "previous_revenue"})
    comparison = (
        sales.unionByName(previous_sales, allowMissingColumns=True)
        .filter((month > month_range["first"]) & (month <= month_range["last"]))
        .groupBy("order_month", "make", "product_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("units", "revenue", "previous_units", "previous_revenue")
            )
        )
    )

    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    # Cast to decimal because the multiplication can overflow 64 bits before the division.
    volume_effect = F.expr(
        "CAST(units - previous_units AS decimal(19, 0)) * previous_revenue div previous_units"
    )
    components = {
        "previous_revenue": previous_revenue,
        "volume_effect": volume_effect,
        "price_effect": revenue - previous_revenue - volume_effect,
        "new_revenue": when(previous_revenue.isNull(), revenue),
        "lost_revenue": when(revenue.isNull(), previous_revenue),
        "revenue": revenue,
    }
    agg_exprs = (sum_or_zero(expr).alias(name) for name, expr in components.items())
    return comparison.groupBy("order_month", "make").agg(*agg_exprs)


def _aggregate_monthly_sales(shop: Shop) -> DataFrame:
    """Sum units and revenue per known product and month. Payments are pre-aggregated to avoid double counting units."""
    order_payments = shop.details.groupBy("order_id").agg(F.sum("total").alias("paid"))
    return (
        filter_dated_orders(shop.orders.filter(col("quantity") > 0))
        .join(order_payments, "order_id")
        .groupBy("product_id", trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("quantity").alias("units"), F.sum("paid").alias("revenue"))
        .join(shop.products.select("product_id", "make"), "product_id")
    )
