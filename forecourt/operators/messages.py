"""Decode order and detail messages from a table or stream. Malformed messages yield nulls, never errors."""

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_validate_utf8

from forecourt.functions.json_rows import parse_json_row, row_fields
from forecourt.schemas import DETAILS, ORDERS, ShopTable, columns

_DETAIL_TOTALS = replace(
    DETAILS, schema=columns(DETAILS.schema["order_id"], DETAILS.schema["total"])
)


def decode_messages(messages: DataFrame, table: ShopTable) -> DataFrame:
    """Add the table's columns parsed from each message, and ``is_object``: whether it was one valid JSON object."""
    partition = (
        col("msg_partition") if "msg_partition" in messages.columns else lit(None)
    )
    messages = messages.withColumn("msg_partition", coalesce(partition, lit(0)))
    parsed = messages.withColumn("_row", _build_parse_expr(table))
    return parsed.select(
        *messages.columns,
        col("_row").isNotNull().alias("is_object"),
        *row_fields("_row", table.schema)
    )


def order_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode each order message into a row with ``Shop.orders`` column names, plus any ``extra_cols``."""
    return decode_messages(messages, ORDERS).selectExpr(
        "msg_offset",
        "msg_ts",
        "id AS order_id",
        "created_at AS order_date",
        "product_id",
        "quantity",
        *extra_cols
    )


def decode_detail_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode each detail message into a row with ``Shop.details`` column names, plus any ``extra_cols``."""
    return decode_messages(messages, DETAILS).selectExpr(
        "msg_offset",
        "msg_ts",
        "id AS detail_id",
        "order_id",
        "payment",
        "total",
        "user_id",
        *extra_cols
    )


def decode_detail_totals(messages: DataFrame) -> DataFrame:
    """Decode only ``order_id`` and ``total``, for sums across all payment methods. ``payment`` is always null."""
    decoded = decode_messages(messages, _DETAIL_TOTALS)
    return decoded.selectExpr("msg_ts", "order_id", "string(NULL) AS payment", "total")


def decode_topics_with_metadata(
    order_topic: DataFrame, detail_topic: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decode both topics, renaming the partition, offset and timestamp columns so they don't collide in a join."""
    orders = order_messages(order_topic, "msg_partition").withColumnsRenamed(
        {
            "msg_partition": "order_partition",
            "msg_offset": "order_offset",
            "msg_ts": "ordered_at",
        }
    )
    details = decode_detail_messages(detail_topic, "msg_partition").withColumnsRenamed(
        {
            "msg_partition": "detail_partition",
            "msg_offset": "detail_offset",
            "msg_ts": "paid_at",
        }
    )
    return orders, details


@cache
def _build_parse_expr(table: ShopTable) -> Column:
    """Build the JSON parsing expression. Cached because building it takes on the order of a thousand JVM calls."""
    return parse_json_row(
        try_validate_utf8(col("msg_value").cast("string")), table.schema
    )
