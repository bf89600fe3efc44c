"""Apply CDC updates and deletes, which incremental ingestion by id high watermark misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.sales import full_name
from forecourt.operators.changes import placed_orders, row_changes, unreadable_changes
from forecourt.operators.history import row_states, state_periods, with_state_as_of
from forecourt.operators.mirror import CdcMirror
from forecourt.operators.sales import get_latest_profiles
from forecourt.schemas import (
    BIGINT,
    CHANGE_LOG_SCHEMA,
    ORDERS,
    PRODUCTS,
    PROFILES,
    TEXT,
    USERS,
    columns,
)
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.versioned import VersionedTable

BUYER_SCHEMA = columns(
    user_id=BIGINT,
    email=TEXT,
    fullname=TEXT,
    profile_id=BIGINT,
    city=TEXT,
    country=TEXT,
)

_PRODUCT_ATTRIBUTES = ("make", "model", "category", "model_year", "inventory_id")


def skipped_changes_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of deduplicated changes that ``merge_order_changes`` skipped for lack of an order id."""
    return VersionedTable(spark, f"{output}/skipped", CHANGE_LOG_SCHEMA)


def merge_order_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply CDC upserts and deletes to a mirror of the orders table, and return the merged orders."""
    output = output or create_scratch_folder(spark, "merged-orders")
    change_log = read_change_log(spark, data_dir)

    skipped = skipped_changes_table(spark, output)
    skipped.overwrite(
        skipped.read().unionByName(unreadable_changes(change_log, ORDERS)).distinct()
    )

    orders = CdcMirror(open_shop(spark, data_dir), ORDERS, f"{output}/orders")
    orders.merge(row_changes(change_log, ORDERS))
    return orders.read()


def merge_buyer_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply CDC changes and write a current snapshot of users with their name and latest address.

    All profiles are mirrored, because deleting the latest one makes the previous one current again.
    """
    output = output or create_scratch_folder(spark, "buyers")
    shop = open_shop(spark, data_dir)
    change_log = read_change_log(spark, data_dir)
    users, profiles = (
        CdcMirror(shop, table, f"{output}/{table.name}") for table in (USERS, PROFILES)
    )
    for mirror in (users, profiles):
        mirror.merge(row_changes(change_log, mirror.table))

    names = users.read().select(
        col("id").alias("user_id"),
        "email",
        full_name("firstname", "lastname").alias("fullname"),
    )
    addresses = get_latest_profiles(
        profiles.read().withColumnRenamed("id", "profile_id"), "city", "country"
    )
    table = VersionedTable(spark, f"{output}/buyers", BUYER_SCHEMA)
    table.overwrite(names.join(addresses, "user_id", "left"))
    return table.read()


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of product attributes, for point-in-time reporting on past sales.

    A change that leaves the tracked attributes unchanged creates no version. ``valid_from`` is null for a
    version that predates the change log, and ``valid_to`` is null for the current version.
    """
    return state_periods(_read_product_states(spark, data_dir)).select(
        col("id").alias("product_id"),
        col("period_no").alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
    )


def labels_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each CDC order to its product's attributes as of order time. ``was_listed`` is true if it existed then."""
    orders = placed_orders(read_change_log(spark, data_dir))
    enriched = with_state_as_of(
        orders, "product_id", _read_product_states(spark, data_dir)
    )
    return enriched.select(
        *orders.columns, col("state").isNotNull().alias("was_listed"), "state.*"
    )


def _read_product_states(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = row_changes(read_change_log(spark, data_dir), PRODUCTS)
    return row_states(
        open_shop(spark, data_dir).read(PRODUCTS), changes, *_PRODUCT_ATTRIBUTES
    )
