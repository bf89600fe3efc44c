"""Streaming order monitoring: time-bounded payment joins, unpaid-order alerts and sales trends."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    plus_seconds,
    time_bucket_start,
    utc_date,
)
from forecourt.functions.sales import is_true
from forecourt.operators.messages import (
    decode_detail_messages,
    order_messages,
    decode_topics_with_metadata,
)
from forecourt.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, columns
from forecourt.sources.exports import open_shop
from forecourt.sources.parquet import append_part, read_folder
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.shop import Shop
from forecourt.sources.topics import (
    ORDER_TOPIC,
    read_both_topics,
    read_topic,
    split_topics,
    stream_topic,
)
from forecourt.sources.versioned import VersionedTable
from forecourt.streaming.pairs import BusyOrders
from forecourt.streaming.replay import REPLAY_BATCHES, replay
from forecourt.streaming.runner import (
    EVERY_FIVE_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
    start_parquet_sink,
)
from forecourt.streaming.state import upsert_sums, deduplicate_messages

MATCHED_PAIR_SCHEMA = columns(
    order_offset=BIGINT,
    detail_offset=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    detail_id=BIGINT,
    payment=TEXT,
    total=INT,
    user_id=BIGINT,
    paired_at=TIMESTAMP,
    order_partition=INT,
    detail_partition=INT,
)
UNPAID_ORDER_SCHEMA = columns(
    order_id=BIGINT, product_id=BIGINT, quantity=INT, deadline=TIMESTAMP
)

# Spark's watermark starts at the Unix epoch and treats anything older as late, so event times are shifted forward.
_CLOCK_LEAD_SECONDS = 2000 * 365 * DAY


def join_within_interval(
    order_topic: DataFrame,
    detail_topic: DataFrame,
    max_delay_seconds: int = HOUR,
    watermark_delay: str = "4 days",
    hot_keys: BusyOrders = BusyOrders(),
) -> DataFrame:
    """Join order and detail messages that were published at most ``max_delay_seconds`` apart.

    A message is evicted from state once it can no longer be matched. ``watermark_delay`` is how far a message
    may lag the latest one and still be processed; ``topic_lateness`` measures the delay the topics need. To run
    the join with a checkpoint, use ``start_bounded_join``.
    """
    orders, details = decode_topics_with_metadata(order_topic, detail_topic)
    orders = orders.withColumn(
        "order_clock", plus_seconds("ordered_at", _CLOCK_LEAD_SECONDS)
    )
    details = details.withColumn(
        "detail_clock", plus_seconds("paid_at", _CLOCK_LEAD_SECONDS)
    )

    # Heavily skewed orders are also joined on a time bucket, so a detail is compared only with orders close in time.
    def time_bucket(timestamp: Column | str) -> Column:
        return when(
            hot_keys.is_flooded(),
            unix_seconds(time_bucket_start(timestamp, 2 * max_delay_seconds + 1)),
        ).otherwise(0)

    candidate_buckets = array(
        *(
            time_bucket(plus_seconds("ordered_at", sign * max_delay_seconds))
            for sign in (-1, 1)
        )
    )
    pairs = hot_keys.join(
        orders.withColumn(
            "reached", explode(array_distinct(candidate_buckets))
        ).withWatermark("order_clock", watermark_delay),
        details.withColumn("period", time_bucket("paid_at")).withWatermark(
            "detail_clock", watermark_delay
        ),
    ).filter(col("reached") == col("period"))
    order_time = col("order_clock")
    max_delay = expr(f"INTERVAL {max_delay_seconds} SECONDS")
    matched_pairs = pairs.filter(
        col("detail_clock").between(order_time - max_delay, order_time + max_delay)
    )
    return matched_pairs.withColumn(
        "paired_at", greatest("ordered_at", "paid_at")
    ).select(*MATCHED_PAIR_SCHEMA.names)


def start_bounded_join(
    order_topic: DataFrame,
    detail_topic: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    max_delay_seconds: int = HOUR,
    watermark_delay: str = "4 days",
    hot_keys: BusyOrders = BusyOrders(),
) -> StreamingQuery:
    """Append the output of ``join_within_interval`` to ``<folder>/rows``. ``hot_keys`` is fixed on the first start."""
    hot_keys = hot_keys.pinned(order_topic.sparkSession, folder)
    return start_parquet_sink(
        join_within_interval(
            order_topic, detail_topic, max_delay_seconds, watermark_delay, hot_keys
        ),
        folder,
        trigger,
    )


def stream_join_bounded(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay_seconds: int = HOUR,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the topics through ``join_within_interval`` and return the matched pairs."""
    messages = read_both_topics(spark, data_dir)
    folder = create_scratch_folder(spark, "bounded-join")
    hot_keys = BusyOrders.in_history(*split_topics(messages))

    def start_query(stream: DataFrame, trigger: Trigger) -> StreamingQuery:
        # The replay is in event-time order, so no message is late.
        return start_bounded_join(
            *split_topics(stream),
            folder,
            trigger,
            max_delay_seconds,
            "1 minute",
            hot_keys,
        )

    replay(messages, "msg_ts", start_query, batches)
    return read_folder(spark, f"{folder}/rows", MATCHED_PAIR_SCHEMA).drop(
        "order_partition", "detail_partition"
    )


def pending_orders_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of unpaid orders whose deadline has not yet passed in event time."""
    return VersionedTable(spark, f"{folder}/waiting", UNPAID_ORDER_SCHEMA)


def read_unpaid_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders whose deadline passed without a payment."""
    return read_folder(spark, f"{folder}/alerts", UNPAID_ORDER_SCHEMA)


def start_unpaid_alerts(
    order_topic: DataFrame,
    detail_topic: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    grace_seconds: int = HOUR,
) -> StreamingQuery:
    """Alert once for each order that has no detail by ``grace_seconds`` after its first message.

    The current event time is the latest message timestamp on either topic. A detail that precedes its order
    counts as a payment, however early, and one after the deadline doesn't retract the alert.
    """
    pending_table = pending_orders_table(order_topic.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_orders = batch.filter("is_new").select("order_id", "is_new")
        updated_orders = (
            batch.filter(isnull("is_new"))
            .drop("is_new")
            .join(new_orders, "order_id", "left")
        )
        batch_max_time = batch.agg(unix_micros(F.max("last_heard"))).first()[0]
        if batch_max_time is None or pending_table.has_batch(batch_id):
            return
        previous_time = pending_table.note("clock")
        current_time = (
            batch_max_time
            if previous_time is None
            else max(previous_time, batch_max_time)
        )
        deadline = unix_micros("deadline")

        # Previously seen orders whose deadline passed before this batch have already been resolved.
        is_unresolved = col("is_new") | (deadline >= previous_time)
        unpaid_orders = updated_orders.filter(
            is_unresolved & ~is_true(col("paid_at") <= col("deadline"))
        )
        open_orders = (
            pending_table.read()
            .join(updated_orders, "order_id", "left_anti")
            .unionByName(unpaid_orders.select(*UNPAID_ORDER_SCHEMA.names))
        )
        append_part(
            open_orders.filter(deadline < current_time),
            f"{folder}/alerts",
            f"batch_id={batch_id}",
        )
        pending_table.overwrite(
            open_orders.filter(deadline >= current_time),
            batch_id=batch_id,
            clock=current_time,
        )

    first_messages = deduplicate_messages(
        order_messages(order_topic).select("order_id", "msg_ts", "msg_offset"),
        "order_id",
    )
    stream = _track_payment_status(
        order_topic, detail_topic, grace_seconds
    ).unionByName(
        first_messages.select("order_id", lit(True).alias("is_new")),
        allowMissingColumns=True,
    )
    return start_foreach_batch(stream, process_batch, folder, trigger, "update")


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the topics and return the orders not paid within an hour, including those still pending at the end."""
    folder = create_scratch_folder(spark, "unpaid")
    replay(
        read_both_topics(spark, data_dir),
        "msg_ts",
        lambda stream, trigger: start_unpaid_alerts(
            *split_topics(stream), folder, trigger
        ),
        batches,
    )
    return read_unpaid_alerts(spark, folder).unionByName(
        pending_orders_table(spark, folder).read()
    )


def sliding_make_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of orders and units per make and one-hour window, partitioned by window start date."""
    schema = columns(
        window_start=TIMESTAMP,
        make=TEXT,
        order_count=BIGINT,
        units=BIGINT,
        window_date=DATE,
    )
    return VersionedTable(
        spark, f"{folder}/windows", schema, partition_by="window_date"
    )


def start_sliding_make_sales(
    order_topic: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Aggregate deduplicated orders and their units per make over one-hour windows that slide every 15 minutes."""
    table = sliding_make_table(shop.spark, folder)

    def save_batch(orders: DataFrame, batch_id: int) -> None:
        window_totals = (
            orders.groupBy(
                time_bucket_start("msg_ts", 15 * MINUTE).alias("quarter"), "product_id"
            )
            .agg(count("*").alias("order_count"), F.sum("quantity").alias("units"))
            .join(shop.products.dropna(subset="make"), "product_id")
            .groupBy(
                window("quarter", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                ),
                "make",
            )
            .agg(
                F.sum("order_count").alias("order_count"), F.sum("units").alias("units")
            )
            .withColumn("window_date", utc_date("window_start"))
        )
        upsert_sums(
            table, window_totals, ["window_date", "window_start", "make"], batch_id
        )

    orders = deduplicate_messages(
        order_messages(order_topic).drop("order_date"), "order_id"
    )
    return start_foreach_batch(orders, save_batch, folder, trigger, "update")


def stream_sliding_make_sales(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the order topic and return orders and units per make and sliding window."""
    shop = open_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "sliding-makes")
    replay(
        read_topic(spark, data_dir, ORDER_TOPIC),
        "msg_ts",
        lambda stream, trigger: start_sliding_make_sales(stream, shop, folder, trigger),
        batches,
    )
    return sliding_make_table(spark, folder).read().drop("window_date")


def heavy_hitters_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of the most frequent products in the order stream so far, with estimated message counts."""
    return VersionedTable(
        spark,
        f"{folder}/products",
        columns(product_id=BIGINT, messages=BIGINT, all_messages=BIGINT),
    )


def start_heavy_products(
    order_topic: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    share: float = 0.005,
    tolerance: float = 0.001,
) -> StreamingQuery:
    """Report every product with more than ``share`` of all messages, and none below ``share - tolerance``.

    The state is a single frequent-items sketch. With k counters its error is at most 3.5 / k of all
    messages, regardless of arrival order, and k is chosen to keep that under half the tolerance.
    """
    table = heavy_hitters_table(order_topic.sparkSession, folder)
    num_counters = math.ceil(10 / tolerance)
    max_results = math.ceil(1 / (share - tolerance))
    sketch = call_function(
        "approx_top_k", col("product_id"), lit(max_results), lit(num_counters)
    )

    def save_batch(summary: DataFrame, batch_id: int) -> None:
        counts = summary.select(
            "all_messages", inline("frequent").alias("product_id", "messages")
        )
        table.overwrite(
            counts.filter(
                col("messages") > col("all_messages") * (share - tolerance / 2)
            ),
            batch_id=batch_id,
        )

    orders = order_messages(order_topic).dropna(subset="product_id")
    summary = orders.agg(sketch.alias("frequent"), count("*").alias("all_messages"))
    return start_foreach_batch(summary, save_batch, folder, trigger, "complete")


def stream_heavy_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the order topic and return the products that account for more than 0.5% of its messages."""
    folder = output or create_scratch_folder(spark, "heavy-products")
    start_heavy_products(
        stream_topic(spark, data_dir, ORDER_TOPIC), folder, AVAILABLE_NOW
    ).awaitTermination()
    return heavy_hitters_table(spark, folder).read()


def _track_payment_status(
    order_topic: DataFrame, detail_topic: DataFrame, grace_seconds: int
) -> DataFrame:
    """Track the first order message and earliest detail timestamp per order id, updating as messages arrive."""
    order_struct = struct("msg_ts", "msg_offset", "product_id", "quantity")
    orders = order_messages(order_topic).select(
        "order_id", "msg_ts", order_struct.alias("placed")
    )
    details = decode_detail_messages(detail_topic).select(
        "order_id", "msg_ts", col("msg_ts").alias("paid_at")
    )
    status = (
        orders.unionByName(details, allowMissingColumns=True)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("placed").alias("first"),
            F.min("paid_at").alias("paid_at"),
            F.max("msg_ts").alias("last_heard"),
        )
    )
    deadline = plus_seconds("first.msg_ts", grace_seconds).alias("deadline")
    return status.select(
        "order_id",
        "first.product_id",
        "first.quantity",
        deadline,
        "paid_at",
        "last_heard",
    )
