"""Stock reports. Products that reference the same inventory row share its stock."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_seconds, when

from forecourt.defaults import REPORT_DATE
from forecourt.functions.sales import remaining_stock, sum_or_zero
from forecourt.operators.allocation import allocate
from forecourt.operators.changes import placed_orders, row_changes
from forecourt.operators.history import row_states, state_periods, with_state_as_of
from forecourt.operators.keyed import join_dimension
from forecourt.operators.sales import filter_dated_orders, get_products_with_inventory
from forecourt.schemas import INVENTORY
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.scratch import materialize
from forecourt.sources.shop import Shop

_DEMAND_WINDOW_DAYS = 28


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventory row's daily running balance, and flag the first day it goes negative."""
    shop = open_shop(spark, data_dir)
    daily_demand = (
        filter_dated_orders(shop.orders)
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .join(get_products_with_inventory(shop), "product_id")
        .groupBy("inventory_id", "inv_quantity", "order_date")
        .agg(sum_or_zero("units").alias("units"))
    )
    running_window = Window.partitionBy("inventory_id").orderBy("order_date")
    first_shortfall_date = F.min(when(col("leftover") < 0, col("order_date"))).over(
        running_window
    )
    return (
        daily_demand.withColumn("units_to_date", F.sum("units").over(running_window))
        .withColumn("leftover", remaining_stock("inv_quantity", "units_to_date"))
        .withColumn(
            "first_shortfall", col("order_date").eqNullSafe(first_shortfall_date)
        )
        .drop("inv_quantity")
    )


def stock_cover(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute days of cover and a stock status for each inventory row, based on trailing 28-day demand."""
    shop = open_shop(spark, data_dir)
    is_recent = col("order_date") > as_of - timedelta(days=_DEMAND_WINDOW_DAYS)
    demand = (
        shop.orders.filter(col("order_date") <= as_of)
        .groupBy("product_id")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("units"),
            F.max("order_date").alias("last_order_date"),
        )
        .join(shop.products, "product_id")
        .groupBy("inventory_id")
        .agg(
            F.sum("units").alias("units_28d"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
    stock, units = col("stock"), col("units_28d")
    days_of_cover = when(
        (stock > 0) & (units > 0), stock.cast("bigint") * _DEMAND_WINDOW_DAYS / units
    )
    status = (
        when(stock.isNull(), "unknown")
        .when(stock <= 0, "out")
        .when(units <= 0, "idle")
        .when(stock < units, "low")
        .otherwise("ok")
    )
    stock_with_demand = shop.inventory.withColumnRenamed("inv_quantity", "stock").join(
        demand, "inventory_id", "left"
    )
    return stock_with_demand.fillna({"units_28d": 0}).withColumns(
        {"days_of_cover": days_of_cover, "status": status}
    )


def stock_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each CDC order to the stock on hand as of order time, and flag orders that exceeded it."""
    shop = open_shop(spark, data_dir)
    change_log = read_change_log(spark, data_dir)
    orders = materialize(placed_orders(change_log))
    events = join_dimension(
        orders, shop.products.select("product_id", "inventory_id"), "product_id", "left"
    )
    stock = col("state.quantity")
    return with_state_as_of(
        events, "inventory_id", _read_stock_states(shop, change_log)
    ).select(
        *orders.columns,
        "inventory_id",
        stock.alias("stock_before"),
        (col("quantity") > stock).alias("oversold")
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each inventory row's quantity was zero or negative, based on the change log.

    ``started_at`` is null if the stockout predates the log, and ``ended_at`` is null if it is ongoing.
    """
    states = _read_stock_states(
        open_shop(spark, data_dir), read_change_log(spark, data_dir)
    )
    stockout_states = states.withColumn("state", when(col("state.quantity") <= 0, True))
    return state_periods(stockout_states).select(
        col("id").alias("inventory_id"),
        "period_no",
        col("valid_from").alias("started_at"),
        col("valid_to").alias("ended_at"),
        (unix_seconds("valid_to") - unix_seconds("valid_from")).alias("seconds_out"),
    )


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to orders in FIFO order. An order that exceeds the remaining stock is backordered in full."""
    shop = open_shop(spark, data_dir)
    stock = get_products_with_inventory(shop).select(
        "product_id", "inventory_id", greatest("inv_quantity", lit(0)).alias("stock")
    )
    orders = shop.orders.filter(col("quantity") > 0).drop("order_date")
    return allocate(join_dimension(orders, stock, "product_id").drop("product_id"))


def _read_stock_states(shop: Shop, change_log: DataFrame) -> DataFrame:
    return row_states(
        shop.read(INVENTORY), row_changes(change_log, INVENTORY), "quantity"
    )
