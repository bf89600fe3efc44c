"""Joins that build sales datasets from the shop's tables.

An order holds a product and a quantity; its details hold the buyer, payment method and amount. A *sale line*
is one detail joined to its order, so an order that is paid in two parts counts its quantity twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from forecourt.functions.sales import full_name
from forecourt.operators.keyed import latest, join_dimension, filter_by_ids
from forecourt.sources.shop import Shop


def build_sale_lines(
    shop: Shop,
    orders: DataFrame | None = None,
    details: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join details to their orders, keeping partitions balanced even if one order has most of the details.

    Either side may be passed already filtered or enriched. ``tasks`` is forwarded to ``join_dimension``.
    """
    orders = shop.orders if orders is None else orders
    details = shop.details if details is None else details
    return join_dimension(
        details, orders, "order_id", keys_like=shop.details, tasks=tasks
    )


def filter_dated_orders(df: DataFrame) -> DataFrame:
    """Return the orders or sale lines with a non-null order date."""
    return df.filter(col("order_date").isNotNull())


def get_products_with_inventory(shop: Shop, how: str = "inner") -> DataFrame:
    """Return products with their ``inv_quantity``. By default, products without an inventory row are dropped."""
    products = shop.products.select(
        "product_id", "make", "model", "category", "inventory_id"
    )
    return products.join(shop.inventory, "inventory_id", how)


def get_sold_products_with_inventory(shop: Shop, sales: DataFrame) -> DataFrame:
    """Like ``get_products_with_inventory``, but only for products in ``sales``, avoiding full scans if they are few."""
    all_products = shop.products.select(
        "product_id", "make", "model", "category", "inventory_id"
    )
    sold_products = filter_by_ids(all_products, "product_id", sales)
    return sold_products.join(
        filter_by_ids(shop.inventory, "inventory_id", sold_products), "inventory_id"
    )


def enrich_orders_with_product(
    shop: Shop, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add the given product attributes to each order."""
    return join_dimension(
        shop.orders, shop.products.select("product_id", *attributes), "product_id", how
    )


def get_car_models(shop: Shop) -> DataFrame:
    """Return products that have a ``make`` and ``model``, adding ``model_id``: the lowest product id for that pair."""
    products = shop.products.select("product_id", "make", "model").dropna()
    return join_dimension(
        products,
        products.groupBy("make", "model").agg(F.min("product_id").alias("model_id")),
        ["make", "model"],
    )


def get_latest_profiles(profiles: DataFrame, *attributes: str) -> DataFrame:
    """Return the highest ``profile_id`` for each ``user_id``, with the given attributes of that profile."""
    user_profiles = profiles.filter(col("user_id").isNotNull()).select(
        "user_id", "profile_id", *attributes
    )
    return latest(user_profiles, ["user_id"], ["profile_id"])


def get_buyer_countries(shop: Shop) -> DataFrame:
    """Return the ``country`` from the latest profile of each ``user_id`` that has one."""
    return get_latest_profiles(shop.profiles, "country").drop("profile_id")


def get_user_names(shop: Shop) -> DataFrame:
    """Return the ``fullname`` of each ``user_id``."""
    return shop.users.select(
        "user_id", full_name("firstname", "lastname").alias("fullname")
    )


def get_buyers(shop: Shop, among: DataFrame | None = None) -> DataFrame:
    """Return ``fullname`` and ``country`` for users with a profile, one row per user to prevent join fan-out.

    ``among`` filters both tables to its ``user_id`` values before they are shuffled.
    """
    names = get_user_names(shop)
    profiles = shop.profiles
    if among is not None:
        user_ids = among.select("user_id").distinct()
        names = names.join(user_ids, "user_id")
        profiles = join_dimension(profiles, user_ids, "user_id")
    return names.join(
        get_latest_profiles(profiles, "country").drop("profile_id"), "user_id"
    )


def priced_orders(shop: Shop) -> DataFrame:
    """Return orders with a positive quantity and a positive amount paid, adding their ``unit_price``."""
    paid_amounts = (
        shop.details.groupBy("order_id")
        .agg(F.sum("total").alias("amount"))
        .filter(col("amount") > 0)
    )
    orders = shop.orders.filter(col("quantity") > 0).join(paid_amounts, "order_id")
    return orders.withColumn("unit_price", try_divide("amount", "quantity")).drop(
        "amount"
    )
