"""Streaming buyer aggregates and sessions from the detail topic.

Resent or updated details are deduplicated, keeping the first version.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.clock import MINUTE, plus_seconds, time_bucket_start, utc_date
from forecourt.functions.sales import sum_or_zero
from forecourt.operators.messages import decode_detail_messages
from forecourt.operators.sales import get_buyers
from forecourt.schemas import BIGINT, DATE, TEXT, TIMESTAMP, columns
from forecourt.sources.exports import open_shop
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.shop import Shop
from forecourt.sources.topics import DETAIL_TOPIC, read_topic
from forecourt.sources.versioned import VersionedTable
from forecourt.streaming.replay import REPLAY_BATCHES, replay
from forecourt.streaming.runner import EVERY_FIVE_SECONDS, Trigger, start_foreach_batch
from forecourt.streaming.state import upsert_sums, deduplicate_messages


def live_user_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of running payment counts and revenue per buyer and day."""
    schema = columns(
        view_date=DATE,
        user_id=BIGINT,
        fullname=TEXT,
        country=TEXT,
        details=BIGINT,
        revenue=BIGINT,
    )
    return VersionedTable(spark, f"{folder}/users", schema, partition_by="view_date")


def start_user_view(
    detail_topic: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Upsert each micro-batch's payments into the live user view. Only buyers in the batch are looked up."""
    table = live_user_table(shop.spark, folder)
    keys = ["view_date", "user_id"]

    def upsert_batch(details: DataFrame, batch_id: int) -> None:
        grouped_payments = details.withColumn("view_date", utc_date("msg_ts")).groupBy(
            *keys
        )
        totals = grouped_payments.agg(
            count("*").alias("details"), F.sum("total").alias("revenue")
        )
        updates = totals.join(get_buyers(shop, among=details), "user_id")
        upsert_sums(table, updates, keys, batch_id, labels=["fullname", "country"])

    return start_foreach_batch(
        _deduplicate_payments(detail_topic), upsert_batch, folder, trigger, "update"
    )


def stream_user_view(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the detail topic and return the live user view."""
    shop = open_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "live-users")
    replay(
        read_topic(spark, data_dir, DETAIL_TOPIC),
        "msg_ts",
        lambda stream, trigger: start_user_view(stream, shop, folder, trigger),
        batches,
    )
    return live_user_table(spark, folder).read()


def session_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of checkout sessions, including open ones, partitioned by last payment date."""
    schema = columns(
        user_id=BIGINT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        details=BIGINT,
        revenue=BIGINT,
        end_date=DATE,
    )
    return VersionedTable(spark, f"{folder}/sessions", schema, partition_by="end_date")


def start_buyer_sessions(
    detail_topic: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    gap_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Sessionize each buyer's payments. A session ends after more than ``gap_seconds`` of inactivity.

    ``session_window`` would send all payments for the walk-in account (a hot key) to one task, and would never
    emit a continuously active session. Payments in the same ``gap_seconds`` time bucket always share a session,
    so they are pre-aggregated, leaving at most one row per buyer and bucket to merge with the stored sessions.
    """
    table = session_table(detail_topic.sparkSession, folder)

    def upsert_batch(details: DataFrame, batch_id: int) -> None:
        lookback_date = details.agg(
            utc_date(plus_seconds(F.min("msg_ts"), -gap_seconds))
        ).first()[0]
        if lookback_date is None or table.has_batch(batch_id):
            return
        intervals = details.groupBy(
            "user_id", time_bucket_start("msg_ts", gap_seconds).alias("slot")
        ).agg(
            F.min("msg_ts").alias("started_at"),
            F.max("msg_ts").alias("ended_at"),
            count("*").alias("details"),
            sum_or_zero("total").alias("revenue"),
        )
        days = [day for day in table.partitions() if day >= lookback_date.isoformat()]
        sessions = _merge_intervals(
            table.read(days).drop("end_date").unionByName(intervals.drop("slot")),
            gap_seconds,
        )
        table.replace(
            sessions.withColumn("end_date", utc_date("ended_at")),
            days,
            batch_id=batch_id,
        )

    return start_foreach_batch(
        _deduplicate_payments(detail_topic), upsert_batch, folder, trigger, "update"
    )


def stream_buyer_sessions(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the detail topic and return every checkout session."""
    folder = create_scratch_folder(spark, "sessions")
    replay(
        read_topic(spark, data_dir, DETAIL_TOPIC),
        "msg_ts",
        lambda stream, trigger: start_buyer_sessions(stream, folder, trigger),
        batches,
    )
    return session_table(spark, folder).read().drop("end_date")


def _deduplicate_payments(detail_topic: DataFrame) -> DataFrame:
    details = decode_detail_messages(detail_topic).drop("order_id", "payment")
    return deduplicate_messages(details, "detail_id").dropna(subset="user_id")


def _merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each buyer's time intervals that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause",
            col("started_at") > plus_seconds(previous_max_end, gap_seconds),
        )
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("details").alias("details"),
            F.sum("revenue").alias("revenue"),
        )
    )
