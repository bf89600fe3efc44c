"""Batch and streaming transformations for the change data capture (CDC) log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from forecourt.defaults import SHOP_DATABASE, TOPIC_PREFIX
from forecourt.functions.json_rows import parse_json_row, row_fields
from forecourt.schemas import BIGINT, ORDERS, SHOP_TABLES, ShopTable, columns

INSERT, UPDATE, DELETE = "c", "u", "d"

ID_ONLY_SCHEMA = columns(id=BIGINT)


def filter_table_changes(
    change_log: DataFrame, *tables: ShopTable, database: str = SHOP_DATABASE
) -> DataFrame:
    """Filter the change log to ``tables``. Other databases reuse the table names, so ``database`` must match too."""
    table_names = [table.source_name for table in tables]
    return change_log.filter(
        (col("source_db") == database) & col("source_table").isin(table_names)
    )


def changed_table_name() -> Column:
    """Map a change's ``source_table`` to this library's name for the shop table."""
    return coalesce(
        *(
            when(col("source_table") == table.source_name, table.name)
            for table in SHOP_TABLES
        )
    )


def row_image() -> Column:
    """Return a change's JSON row image: the before image for deletes, otherwise the after image."""
    return when(col("op") == DELETE, col("before_row")).otherwise(col("after_row"))


def decode_changes(change_log: DataFrame, table: ShopTable) -> DataFrame:
    """Return a table's changes with the row image parsed into extra columns, which are null if unparseable."""
    parsed = filter_table_changes(change_log, table).withColumn(
        "_image", parse_json_row(row_image(), table.schema)
    )
    return parsed.select(*change_log.columns, *row_fields("_image", table.schema))


def row_changes(change_log: DataFrame, table: ShopTable) -> DataFrame:
    """Return changes with a non-null ``id``: the table's columns, ``log_pos``, ``changed_at``, ``op`` and ``deleted``."""
    valid_changes = decode_changes(change_log, table).filter(col("id").isNotNull())
    return valid_changes.select(
        *table.schema.names,
        "log_pos",
        "changed_at",
        "op",
        (col("op") == DELETE).alias("deleted")
    )


def placed_orders(change_log: DataFrame) -> DataFrame:
    """Return deduplicated order inserts: ``log_pos``, ``order_id``, ``product_id`` and ``quantity``."""
    inserts = row_changes(change_log.filter(col("op") == INSERT), ORDERS)
    return inserts.select(
        "log_pos", col("id").alias("order_id"), "product_id", "quantity"
    ).distinct()


def unreadable_changes(change_log: DataFrame, table: ShopTable) -> DataFrame:
    """Return the raw change records that ``row_changes`` skips because they have no parseable ``id``."""
    return (
        decode_changes(change_log, table)
        .filter(col("id").isNull())
        .select(*change_log.columns)
    )


def change_messages(
    change_log: DataFrame,
    database: str = SHOP_DATABASE,
    prefix: str = TOPIC_PREFIX,
    ops: Sequence[str] | None = None,
) -> DataFrame:
    """Unwrap one database's changes into flat messages, each routed to its table's topic.

    The payload is the after image, so deletes and changes with malformed images are dropped.
    Messages don't distinguish updates from inserts; pass ``ops=[INSERT]`` to send new rows only.
    """
    op_filter = col("op") != DELETE if ops is None else col("op").isin(list(ops))
    parsed = change_log.filter((col("source_db") == database) & op_filter).withColumn(
        "_row", parse_json_row(col("after_row"), ID_ONLY_SCHEMA)
    )
    return parsed.filter(col("_row").isNotNull()).select(
        concat_ws(".", lit(prefix), "source_db", "source_table").alias("topic"),
        "log_pos",
        col("_row.id").alias("row_id"),
        col("after_row").alias("msg_value"),
        col("changed_at").alias("msg_ts"),
    )
