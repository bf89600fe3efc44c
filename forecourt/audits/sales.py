"""Sales audits: dropped rows, duplicate charges, price outliers and batch/speed layer reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from forecourt.defaults import REPORT_DATE, RETENTION_START
from forecourt.functions.clock import utc_date
from forecourt.functions.sales import sum_or_zero
from forecourt.operators.keyed import (
    count_by_key,
    join_dimension,
    estimate_num_partitions,
)
from forecourt.operators.ordered import (
    running_min,
    running_row_number,
    with_running_aggregates,
)
from forecourt.operators.quantiles import compute_exact_medians
from forecourt.operators.sales import (
    priced_orders,
    build_sale_lines,
    get_products_with_inventory,
)
from forecourt.plans.speed_history import daily_sales
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import materialize


def dropped_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and details dropped from the product view or user view, each with the first applicable reason."""
    shop = open_shop(spark, data_dir)
    products = _with_parent_fault(
        shop.products, shop.inventory, "inventory_id", "no_inventory"
    )
    users = _with_parent_fault(
        shop.users, shop.profiles.select("user_id").distinct(), "user_id", "no_profile"
    )
    orders = _with_parent_fault(
        shop.orders, products, "product_id", "no_product"
    ).withColumnRenamed("fault", "product_fault")
    details = _with_parent_fault(
        shop.details.drop("payment"), users, "user_id", "no_user"
    )

    num_partitions = estimate_num_partitions(shop.orders, shop.details)
    # Spark can split a skewed key (an order with many payments) across tasks in a left join, but not a full outer join.
    unpaid_orders = shop.orders.join(
        count_by_key(shop.details, "order_id", num_partitions), "order_id", "left_anti"
    )
    sale_lines = join_dimension(
        details,
        orders,
        "order_id",
        "left",
        keys_like=shop.details,
        tasks=num_partitions,
    ).unionByName(unpaid_orders, allowMissingColumns=True)
    common_reason = (
        when(col("product_id").isNull(), "no_order")
        .when(col("detail_id").isNull(), "no_detail")
        .when(col("order_date").isNull(), "no_date")
    )
    reasons = {
        "product_view_reason": coalesce(common_reason, "product_fault"),
        "user_view_reason": coalesce(common_reason, "fault"),
    }
    findings = sale_lines.withColumns(reasons).select(
        "order_id", "detail_id", "order_date", "total", *reasons
    )
    return findings.dropna(how="all", subset=list(reasons))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find details that duplicate an earlier one by order, user, amount and payment method, inflating every view."""
    dedup_keys = ["order_id", "user_id", "payment", "total"]
    ranked = with_running_aggregates(
        open_shop(spark, data_dir).details,
        dedup_keys,
        ["detail_id"],
        copy_no=running_row_number(),
        original_id=running_min("detail_id"),
    )
    return ranked.filter(col("copy_no") > 1).select(
        "detail_id", "original_id", col("copy_no").cast("int"), *dedup_keys
    )


def unit_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 3, min_orders: int = 5
) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below their product's exact median unit price."""
    orders = materialize(
        priced_orders(open_shop(spark, data_dir)).select(
            "order_id", "product_id", "unit_price"
        )
    )
    medians = compute_exact_medians(orders, "product_id", "unit_price").filter(
        col("group_rows") >= min_orders
    )

    price = col("unit_price")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    findings = join_dimension(orders, medians, "product_id").select(
        "order_id",
        "product_id",
        price,
        median.alias("median_price"),
        direction.alias("direction"),
    )
    return findings.dropna(subset="direction")


def speed_batch_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = RETENTION_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Reconcile sales between the batch and speed layers, per day and product."""
    shop = open_shop(spark, data_dir)

    def aggregate_daily(layer: str, sales: DataFrame) -> DataFrame:
        return (
            sales.filter(col("view_date").between(first_day, last_day))
            .groupBy("view_date", "product_id")
            .agg(
                sum_or_zero("sold").alias(f"{layer}_sold"),
                sum_or_zero("revenue").alias(f"{layer}_revenue"),
            )
        )

    batch_sales = build_sale_lines(shop).withColumnsRenamed(
        {"order_date": "view_date", "quantity": "sold", "total": "revenue"}
    )
    speed_sales = daily_sales(spark, data_dir).withColumn("view_date", utc_date("slot"))
    joined = aggregate_daily("batch", batch_sales).join(
        aggregate_daily("speed", speed_sales), ["view_date", "product_id"], "full"
    )

    status = (
        when(col("speed_sold").isNull(), "batch_only")
        .when(col("batch_sold").isNull(), "speed_only")
        .when(
            (col("batch_sold") == col("speed_sold"))
            & (col("batch_revenue") == col("speed_revenue")),
            "match",
        )
        .otherwise("differs")
    )
    return joined.join(
        get_products_with_inventory(shop), "product_id", "left_semi"
    ).select(
        "view_date",
        "product_id",
        "batch_sold",
        "speed_sold",
        "batch_revenue",
        "speed_revenue",
        status.alias("status"),
    )


def _with_parent_fault(
    df: DataFrame, parent_df: DataFrame, join_key: str, orphan_reason: str
) -> DataFrame:
    """Add a ``fault`` column: ``orphan_reason`` for a row without a parent, otherwise the parent's fault, if any."""
    parent_fault = (
        col("fault") if "fault" in parent_df.columns else lit(None).cast("string")
    )
    joined = join_dimension(
        df,
        parent_df.select(join_key, struct(parent_fault.alias("fault")).alias("parent")),
        join_key,
        "left",
    )
    fault = when(col("parent").isNull(), orphan_reason).otherwise(col("parent.fault"))
    return joined.select(*df.columns, fault.alias("fault"))
