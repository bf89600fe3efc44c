"""Stateless ingestion for the speed layer: CDC publishing, message decoding and quarantine of invalid messages."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.defaults import REPORT_DATE
from forecourt.operators.changes import change_messages
from forecourt.operators.messages import (
    decode_messages,
    decode_detail_messages,
    order_messages,
)
from forecourt.schemas import DETAILS, ORDERS, PARTITIONED_MESSAGE_SCHEMA, TEXT, columns
from forecourt.sources.exports import stream_change_log
from forecourt.sources.parquet import append_part, read_folder
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.topics import DETAIL_TOPIC, ORDER_TOPIC, stream_topic
from forecourt.streaming.runner import (
    EVERY_FIVE_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    drain_stream,
    start_foreach_batch,
    start_writer,
)

QUARANTINE_SCHEMA = columns(
    *PARTITIONED_MESSAGE_SCHEMA, topic=TEXT, reason=TEXT, field_name=TEXT
)

_TOPIC_TABLES = {ORDER_TOPIC: ORDERS, DETAIL_TOPIC: DETAILS}

# The streaming job drops or miscounts messages that lack these fields. Only the first invalid field is reported.
_REQUIRED_FIELDS = {
    ORDER_TOPIC: ("id", "product_id", "quantity"),
    DETAIL_TOPIC: ("id", "order_id", "payment", "total", "user_id"),
}


def change_capture_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert the change log to flattened messages, partitioned by topic. Reuse ``output`` to resume a feed."""
    return drain_stream(
        change_messages(stream_change_log(spark, data_dir)), output, "topic"
    )


def message_key() -> Column:
    """Build the JSON key for a ``change_messages`` row, e.g. ``{"id":17}``, or null if its id cannot be parsed."""
    return when(col("row_id").isNotNull(), to_json(struct(col("row_id").alias("id"))))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert ``change_messages`` to Kafka records, keyed by row id so that a row's changes share a partition."""
    return messages.select(
        "topic", message_key().alias("key"), col("msg_value").alias("value")
    )


def start_kafka_feed(
    change_log: DataFrame,
    servers: str,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Publish a CDC stream to Kafka, one topic per table, with at-least-once delivery."""
    writer = to_kafka_records(change_messages(change_log)).writeStream.format("kafka")
    return start_writer(
        change_log.sparkSession,
        writer.option("kafka.bootstrap.servers", servers),
        folder,
        trigger,
    )


def decode_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Decode the order stream into typed rows. As in ingest, the order date comes from the job, not the message."""
    orders = order_messages(stream_topic(spark, data_dir, ORDER_TOPIC))
    orders_with_date = orders.select(
        "msg_offset",
        lit(start_date).alias("order_created_at"),
        "order_id",
        "product_id",
        "quantity",
    )
    return drain_stream(orders_with_date, output)


def decode_order_details(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode the detail stream into typed rows."""
    return drain_stream(
        decode_detail_messages(stream_topic(spark, data_dir, DETAIL_TOPIC)).drop(
            "msg_ts"
        ),
        output,
    )


def start_quarantine(
    topics: Mapping[str, DataFrame], folder: str, trigger: Trigger = EVERY_FIVE_SECONDS
) -> StreamingQuery:
    """Validate and route order and detail messages. ``topics`` maps each topic name to its stream.

    Invalid messages are written to ``<folder>/quarantine`` with their raw payload and a failure reason.
    Valid messages are written to ``<folder>/<topic>`` as typed rows.
    """
    orders, details = (
        _validate_messages(topics[topic], topic)
        for topic in (ORDER_TOPIC, DETAIL_TOPIC)
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = col("reason").isNotNull()
        partition_dir = f"batch_id={batch_id}"
        append_part(
            batch_df.filter(is_invalid).select(*QUARANTINE_SCHEMA.names),
            f"{folder}/quarantine",
            partition_dir,
        )
        for topic, table in _TOPIC_TABLES.items():
            valid_df = batch_df.filter(~is_invalid & (col("topic") == topic))
            typed_df = valid_df.select(
                "msg_partition", "msg_offset", "msg_ts", *table.schema.names
            )
            append_part(typed_df, f"{folder}/{topic}", partition_dir)

    messages = orders.unionByName(details, allowMissingColumns=True)
    return start_foreach_batch(messages, route_batch, folder, trigger, has_state=False)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and report the messages that the streaming job would silently drop or miscount."""
    folder = output or create_scratch_folder(spark, "dead-letters")
    topics = {topic: stream_topic(spark, data_dir, topic) for topic in _TOPIC_TABLES}
    start_quarantine(topics, folder, AVAILABLE_NOW).awaitTermination()
    return read_folder(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA).select(
        "topic", "msg_offset", "reason", "field_name"
    )


def _validate_messages(messages: DataFrame, topic: str) -> DataFrame:
    first_invalid_field = coalesce(
        *(when(col(name).isNull(), name) for name in _REQUIRED_FIELDS[topic])
    )
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "not_object")
        .when(first_invalid_field.isNotNull(), "bad_field")
    )
    return decode_messages(messages, _TOPIC_TABLES[topic]).withColumns(
        {
            "topic": lit(topic),
            "reason": reason,
            "field_name": when(col("is_object"), first_invalid_field),
        }
    )
