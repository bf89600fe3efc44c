"""Denormalized sales fact table, for reporting without joins."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.clock import month_label
from forecourt.operators.keyed import join_dimension
from forecourt.operators.sales import (
    get_buyer_countries,
    build_sale_lines,
    get_products_with_inventory,
    get_user_names,
)
from forecourt.schemas import BIGINT, DATE, INT, TEXT, columns
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.versioned import VersionedTable

SALE_FACT_SCHEMA = columns(
    detail_id=BIGINT,
    order_id=BIGINT,
    order_date=DATE,
    product_id=BIGINT,
    make=TEXT,
    model=TEXT,
    category=TEXT,
    inv_quantity=INT,
    user_id=BIGINT,
    fullname=TEXT,
    country=TEXT,
    payment=TEXT,
    quantity=INT,
    total=INT,
)


def sale_fact_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the fact table, partitioned by ``order_month``: ``yyyy-MM``, or ``unknown`` for undated orders."""
    return VersionedTable(
        spark,
        path,
        columns(*SALE_FACT_SCHEMA, order_month=TEXT),
        partition_by="order_month",
    )


def sale_facts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every sale line enriched with its product, stock, buyer and country. Unmatched lookups yield nulls."""
    shop = open_shop(spark, data_dir)
    buyers = get_user_names(shop).join(get_buyer_countries(shop), "user_id", "full")
    orders = join_dimension(
        shop.orders, get_products_with_inventory(shop, "left"), "product_id", "left"
    )
    details = join_dimension(shop.details, buyers, "user_id", "left")

    table = sale_fact_table(spark, output or create_scratch_folder(spark, "sale-facts"))
    table.overwrite(
        build_sale_lines(shop, orders, details).withColumn(
            "order_month", month_label("order_date")
        )
    )
    return table.read().drop("order_month")
