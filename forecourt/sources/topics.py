"""Readers for Kafka topics and their exports in a data directory. All use ``PARTITIONED_MESSAGE_SCHEMA``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.defaults import SHOP_DATABASE, TOPIC_PREFIX
from forecourt.schemas import PARTITIONED_MESSAGE_SCHEMA, ShopTable
from forecourt.session import get_shuffle_partitions
from forecourt.sources.exports import read_export, stream_export

ORDER_TOPIC = "order_topic"
DETAIL_TOPIC = "detail_topic"


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_export(
        spark, data_dir, topic, PARTITIONED_MESSAGE_SCHEMA, recursiveFileLookup="true"
    )


def stream_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return stream_export(
        spark, data_dir, topic, PARTITIONED_MESSAGE_SCHEMA, recursiveFileLookup="true"
    )


def read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order and detail messages, adding a ``topic`` column to identify their source."""
    orders, details = (
        read_topic(spark, data_dir, topic).withColumn("topic", lit(topic))
        for topic in (ORDER_TOPIC, DETAIL_TOPIC)
    )
    return orders.unionByName(details)


def split_topics(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``read_both_topics`` into order messages and detail messages."""
    orders, details = (
        messages.filter(col("topic") == topic).drop("topic")
        for topic in (ORDER_TOPIC, DETAIL_TOPIC)
    )
    return orders, details


def topic_name(
    table: ShopTable, prefix: str = TOPIC_PREFIX, database: str = SHOP_DATABASE
) -> str:
    """Return the name of the Kafka topic for a table's change data capture (CDC) events."""
    return f"{prefix}.{database}.{table.source_name}"


def stream_kafka_topic(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Subscribe to a topic with a dedicated consumer group. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint.
    """
    reader = spark.readStream.format("kafka").options(
        **_kafka_options(spark, servers, topic)
    )
    return from_kafka_records(reader.option("startingOffsets", starting_offsets).load())


def read_kafka_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read all retained messages from a Kafka topic as a batch."""
    return from_kafka_records(
        spark.read.format("kafka")
        .options(**_kafka_options(spark, servers, topic))
        .load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and select Kafka source columns to match ``PARTITIONED_MESSAGE_SCHEMA``."""
    renames = {
        "offset": "msg_offset",
        "key": "msg_key",
        "value": "msg_value",
        "timestamp": "msg_ts",
    }
    return records.withColumnsRenamed(renames | {"partition": "msg_partition"}).select(
        *PARTITIONED_MESSAGE_SCHEMA.names
    )


def _kafka_options(spark: SparkSession, servers: str, topic: str) -> dict[str, str]:
    # CDC topics often have a single partition; set minPartitions so that decoding is not limited to one task.
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "minPartitions": str(get_shuffle_partitions(spark)),
    }
