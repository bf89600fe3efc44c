"""Brokerless speed layer: publish changes to partitioned file-based topics and trace each sale to its source messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.clock import utc_date
from forecourt.operators.changes import change_messages, filter_table_changes
from forecourt.operators.keyed import join_dimension
from forecourt.operators.messages import decode_topics_with_metadata
from forecourt.operators.ordered import running_row_number, with_running_aggregates
from forecourt.operators.sales import get_sold_products_with_inventory
from forecourt.schemas import (
    BIGINT,
    DATE,
    DETAILS,
    INT,
    ORDERS,
    PARTITIONED_MESSAGE_SCHEMA,
    TEXT,
    columns,
)
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.parquet import append_part, create_empty_df, read_folder
from forecourt.sources.scratch import materialize, create_scratch_folder
from forecourt.sources.shop import Shop
from forecourt.sources.topics import (
    DETAIL_TOPIC,
    ORDER_TOPIC,
    read_topic,
    stream_topic,
    topic_name,
)
from forecourt.sources.versioned import VersionedTable
from forecourt.streaming.feeds import message_key
from forecourt.streaming.pairs import BusyOrders
from forecourt.streaming.replay import REPLAY_BATCHES, replay
from forecourt.streaming.runner import (
    EVERY_FIVE_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
)
from forecourt.streaming.speed import speed_table

log = logging.getLogger(__name__)

TRACED_SALE_SCHEMA = columns(
    order_partition=INT,
    order_offset=BIGINT,
    detail_partition=INT,
    detail_offset=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    payment=TEXT,
    total=INT,
    view_date=DATE,
)

_TOPIC_TABLES = {ORDER_TOPIC: ORDERS, DETAIL_TOPIC: DETAILS}
_TOPIC_PARTITION_KEY = ["topic", "msg_partition"]


def start_topic_feed(
    change_log: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    partitions: int = 4,
) -> StreamingQuery:
    """Publish the order and detail changes, exactly once, to the two topics in the data directory ``folder``.

    Messages are partitioned by row id, so each row's changes stay in order; those without a readable id go to partition 0.
    Offsets are contiguous from 0 in each partition, ordered by arrival and, within a batch, by log position.
    """
    spark = change_log.sparkSession
    offsets_table = VersionedTable(
        spark, f"{folder}/sent", columns(topic=TEXT, msg_partition=INT, sent=BIGINT)
    )
    for topic in _TOPIC_TABLES:
        append_part(
            create_empty_df(spark, PARTITIONED_MESSAGE_SCHEMA),
            f"{folder}/{topic}.parquet",
            "start",
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if offsets_table.has_batch(batch_id):
            return
        # One message count per topic partition, so this is small enough to broadcast.
        start_offsets = offsets_table.read()
        numbered_messages = with_running_aggregates(
            batch, _TOPIC_PARTITION_KEY, ["log_pos"], place=running_row_number()
        )
        messages = numbered_messages.join(
            broadcast(start_offsets), _TOPIC_PARTITION_KEY, "left"
        ).withColumns(
            {
                "msg_offset": coalesce("sent", lit(0)) + col("place") - 1,
                "msg_key": message_key().cast("binary"),
                "msg_value": col("msg_value").cast("binary"),
            }
        )
        for topic, table in _TOPIC_TABLES.items():
            topic_messages = messages.filter(col("topic") == topic_name(table)).to(
                PARTITIONED_MESSAGE_SCHEMA
            )
            append_part(
                topic_messages, f"{folder}/{topic}.parquet", f"batch-{batch_id}"
            )
        counts = start_offsets.unionByName(
            batch.select(*_TOPIC_PARTITION_KEY, lit(1).alias("sent"))
        )
        offsets_table.overwrite(
            counts.groupBy(*_TOPIC_PARTITION_KEY).agg(F.sum("sent").alias("sent")),
            batch_id=batch_id,
        )

    partition = coalesce(pmod("row_id", lit(partitions)), lit(0)).cast("int")
    messages = change_messages(
        filter_table_changes(change_log, *_TOPIC_TABLES.values())
    ).withColumn("msg_partition", partition)
    return start_foreach_batch(
        messages, publish_batch, folder, trigger, has_state=False
    )


def read_traced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sale stored under ``folder``, with the partitions and offsets of its two source messages."""
    return read_folder(spark, f"{folder}/sales", TRACED_SALE_SCHEMA)


def start_traced_speed_view(
    order_topic: DataFrame,
    detail_topic: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    hot_keys: BusyOrders = BusyOrders(),
) -> StreamingQuery:
    """Maintain the speed view and its lineage (see ``read_traced_sales``). Unlike the standard job, this writes every pair."""
    view = speed_table(shop.spark, folder)
    group_cols = ["view_date", "product_id", "payment"]

    def save_batch(pairs: DataFrame, batch_id: int) -> None:
        products = materialize(get_sold_products_with_inventory(shop, pairs))
        append_part(
            join_dimension(pairs, products, "product_id", "left_semi"),
            f"{folder}/sales",
            f"batch_id={batch_id}",
        )
        sums = pairs.groupBy(*group_cols).agg(
            count("*").alias("pair_count"),
            F.sum("quantity").alias("sold"),
            F.sum("total").alias("revenue"),
        )
        view_rows = sums.join(products, "product_id").withColumn(
            "created_at", current_timestamp()
        )
        log.info(
            "traced speed view: batch %d wrote %d rows",
            batch_id,
            view.append(view_rows, batch_id),
        )

    pairs = hot_keys.pinned(shop.spark, folder).join(
        *decode_topics_with_metadata(order_topic, detail_topic)
    )
    pairs_with_date = pairs.withColumn(
        "view_date", utc_date(greatest("ordered_at", "paid_at"))
    )
    return start_foreach_batch(
        pairs_with_date.select(*TRACED_SALE_SCHEMA.names), save_batch, folder, trigger
    )


def partitioned_feed_to_speed(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the change log into partitioned topics, run the speed view job on them, and return its traced sales."""
    topics_dir = create_scratch_folder(spark, "topics")
    folder = create_scratch_folder(spark, "speed")
    changes = filter_table_changes(
        read_change_log(spark, data_dir), *_TOPIC_TABLES.values()
    )
    replay(
        changes,
        "log_pos",
        lambda stream, trigger: start_topic_feed(stream, topics_dir, trigger),
        batches,
    )

    hot_keys = BusyOrders.in_history(
        *(read_topic(spark, topics_dir, topic) for topic in _TOPIC_TABLES)
    )
    streams = (stream_topic(spark, topics_dir, topic) for topic in _TOPIC_TABLES)
    start_traced_speed_view(
        *streams, open_shop(spark, data_dir), folder, AVAILABLE_NOW, hot_keys
    ).awaitTermination()
    return read_traced_sales(spark, folder)
