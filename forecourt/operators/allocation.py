"""First come, first served stock allocation that avoids processing all of an inventory item's orders sequentially."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from forecourt.functions.sales import is_true
from forecourt.operators.keyed import join_dimension, top_k_per_group
from forecourt.operators.ordered import with_running_aggregates, total
from forecourt.sources.scratch import materialize, materialize_measured

# With at most this many units left, only a few hundred orders per inventory item are candidates to be filled.
_SMALL_STOCK_THRESHOLD = 128

_ORDER_COLUMNS = ("order_id", "inventory_id", "quantity")


def allocate(orders: DataFrame, small_stock: int = _SMALL_STOCK_THRESHOLD) -> DataFrame:
    """Allocate each inventory item's stock by ``order_id``, skipping orders that can't be filled in full.

    ``orders`` has ``order_id``, ``inventory_id``, a positive ``quantity`` and the item's opening ``stock``.
    The result has ``filled`` and ``stock_after`` in place of ``stock``.

    Each outcome depends on all earlier orders, and orders may be heavily skewed toward one item. Large
    stocks are therefore allocated with running sums, in passes that each at least halve them. The remaining
    stock can fill so few orders that the candidates can be selected and processed sequentially.
    """
    resolved_dfs = []
    pending, metrics = materialize_measured(orders, stock=F.max("stock"))
    while (metrics["stock"] or 0) > small_stock:
        resolved, unresolved = _allocate_until_stock_halved(pending)
        resolved_dfs.append(resolved)
        pending, metrics = materialize_measured(unresolved, stock=F.max("stock"))
    return reduce(
        DataFrame.union, resolved_dfs, _allocate_small_stock(pending, small_stock)
    )


def _allocate_until_stock_halved(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Allocate until at most half of each item's stock is left.

    An order is small if it requests at most half the stock. Small orders are filled and large ones skipped,
    up to and including the first exception: a small order that no longer fits, or a large one that does.
    Returns the resolved orders, and the unresolved orders with their remaining stock.
    """
    quantity = col("quantity")
    available = col("available")
    is_small = quantity <= col("stock") / 2
    can_fill = quantity <= available
    stock_after = (available - when(can_fill, quantity).otherwise(0)).cast("int")

    small_quantity = when(is_small, quantity).otherwise(0)
    running_totals = with_running_aggregates(
        pending, ["inventory_id"], ["order_id"], taken=total(small_quantity)
    )
    orders = materialize(
        running_totals.withColumn(
            "available", col("stock") - col("taken") + small_quantity
        ).drop("taken")
    )
    cutoffs = (
        orders.filter(is_small != can_fill)
        .groupBy("inventory_id")
        .agg(
            F.min("order_id").alias("exception_id"),
            min_by(stock_after, "order_id").alias("stock_left"),
        )
    )
    joined = join_dimension(orders, materialize(cutoffs), "inventory_id", "left")
    is_after_cutoff = is_true(col("order_id") > col("exception_id"))
    return (
        joined.filter(~is_after_cutoff).select(
            *_ORDER_COLUMNS, can_fill.alias("filled"), stock_after.alias("stock_after")
        ),
        joined.filter(is_after_cutoff).select(
            *_ORDER_COLUMNS, col("stock_left").alias("stock")
        ),
    )


def _allocate_small_stock(pending: DataFrame, small_stock: int) -> DataFrame:
    """Resolve all orders for items with at most ``small_stock`` units in stock.

    Once an order is rejected, so are all later orders of the same quantity. Only the first stock / quantity
    orders of each quantity can therefore be filled, which is about stock * ln(stock) candidates in total.
    """
    candidates = pending.filter(col("quantity") <= col("stock"))
    queues = (
        top_k_per_group(
            candidates,
            ["inventory_id", "quantity"],
            ["order_id"],
            small_stock,
            rank="nth",
        )
        .filter(col("nth") * col("quantity") <= col("stock"))
        .groupBy("inventory_id", "stock")
        .agg(sort_array(collect_list(struct("order_id", "quantity"))).alias("queue"))
    )

    def get_remaining_stock(fills: Column) -> Column:
        return coalesce(try_element_at(fills, lit(-1))["stock_after"], "stock")

    def try_fill_order(fills: Column, order: Column) -> Column:
        stock_after = get_remaining_stock(fills) - order["quantity"]
        fill = struct(
            order["order_id"].alias("order_id"), stock_after.alias("stock_after")
        )
        return when(stock_after >= 0, array_append(fills, fill)).otherwise(fills)

    empty_fills = array().cast("array<struct<order_id: bigint, stock_after: int>>")
    allocations = materialize(
        queues.select(
            "inventory_id",
            aggregate("queue", empty_fills, try_fill_order).alias("fills"),
        )
    )
    fills_so_far = F.filter("fills", lambda fill: fill["order_id"] <= col("order_id"))
    return join_dimension(pending, allocations, "inventory_id", "left").select(
        *_ORDER_COLUMNS,
        is_true(array_contains("fills.order_id", col("order_id"))).alias("filled"),
        get_remaining_stock(fills_so_far).alias("stock_after"),
    )
