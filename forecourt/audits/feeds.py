"""Audits of the CDC log and topics: ingestion gaps, lost events and late-arriving messages."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    some,
    struct,
    try_divide,
    unhex,
    when,
)

from forecourt.audits.tables import union_shop_tables
from forecourt.defaults import RETENTION_START
from forecourt.functions.clock import DAY, HOUR, MINUTE, plus_seconds, utc_date
from forecourt.functions.json_rows import parse_json_row
from forecourt.functions.sales import is_true
from forecourt.operators.changes import (
    DELETE,
    ID_ONLY_SCHEMA,
    INSERT,
    UPDATE,
    changed_table_name,
    filter_table_changes,
    row_image,
    row_changes,
)
from forecourt.operators.keyed import count_by_key, latest, estimate_num_partitions
from forecourt.operators.ordered import (
    running_max,
    previous_value,
    with_running_aggregates,
)
from forecourt.operators.sales import build_sale_lines
from forecourt.plans.speed_history import retained_messages
from forecourt.schemas import SHOP_TABLES, ShopTable
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.scratch import materialize
from forecourt.sources.topics import DETAIL_TOPIC, ORDER_TOPIC, read_both_topics

_DELAY_BUCKET_SECONDS = (
    0,
    5,
    MINUTE,
    10 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
    3 * DAY,
    7 * DAY,
)


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the high-water mark and the count of pending rows above it for each table with rows or changes."""
    high_water_marks = (
        union_shop_tables(open_shop(spark, data_dir), ID_ONLY_SCHEMA)
        .groupBy("table_name")
        .agg(F.max("id").alias("highest_id"))
    )
    changes = _read_changes_with_row_id(spark, data_dir).select(
        changed_table_name().alias("table_name"), "row_id", "log_pos", "op"
    )
    active_rows = latest(changes, ["table_name", "row_id"], ["log_pos"]).filter(
        col("op") != DELETE
    )

    # Small enough to broadcast: one high-water mark for each of the six tables.
    high_water_marks = materialize(high_water_marks)
    pending_rows = active_rows.join(
        broadcast(high_water_marks), "table_name", "left"
    ).filter(~is_true(col("row_id") <= col("highest_id")))
    return (
        high_water_marks.unionByName(pending_rows, allowMissingColumns=True)
        .groupBy("table_name", "highest_id")
        .agg(
            count("row_id").alias("waiting_rows"),
            F.max("row_id").alias("highest_waiting_id"),
        )
    )


def ingest_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates, deletes and late inserts below the high-water mark that incremental ingestion misses."""
    shop = open_shop(spark, data_dir)
    change_log = read_change_log(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            find_table_drift(shop.read(table), change_log, table)
            for table in SHOP_TABLES
        ),
    )


def find_table_drift(
    lake_rows: DataFrame, change_log: DataFrame, table: ShopTable
) -> DataFrame:
    """Find a table's rows that would stay out of sync after the next ingest, each with its latest log position."""
    row_struct = struct(*table.schema.names)
    changes = row_changes(change_log, table).select(
        "id", "log_pos", "deleted", row_struct.alias("in_source")
    )
    joined = latest(changes, ["id"], ["log_pos"]).join(
        lake_rows.select("id", row_struct.alias("in_lake")), "id", "left"
    )

    in_lake = col("in_lake").isNotNull()
    drift_type = (
        when(col("deleted"), when(in_lake, "missed_delete"))
        .when(in_lake, when(col("in_source") != col("in_lake"), "missed_update"))
        .when(col("id") < lake_rows.agg(F.max("id")).scalar(), "missed_insert")
    )
    findings = joined.select(
        lit(table.name).alias("table_name"),
        col("id").alias("row_id"),
        drift_type.alias("drift"),
        "log_pos",
    )
    return findings.dropna(subset="drift")


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC events that are inconsistent with the row's previous event, indicating a lost event in between.

    Row images are compared by SHA-256 hash to avoid shuffling long addresses.
    """
    image_hashes = (
        unhex(sha2(name, 256)).alias(name) for name in ("before_row", "after_row")
    )
    changes = (
        _read_changes_with_row_id(spark, data_dir)
        .select("log_pos", "source_table", "row_id", "op", *image_hashes)
        .distinct()
    )
    change = struct("log_pos", "op", "after_row")
    with_previous = with_running_aggregates(
        materialize(changes),
        ["source_table", "row_id"],
        ["log_pos"],
        last=previous_value(change),
    )

    was_deleted = col("last.op") == DELETE
    is_update_or_delete = col("op").isin(UPDATE, DELETE)
    images_match = is_true(col("before_row") == col("last.after_row"))
    problem = (
        when((col("op") == INSERT) & ~was_deleted, "insert_of_live_row")
        .when(is_update_or_delete & was_deleted, "change_of_deleted_row")
        .when(is_update_or_delete & ~images_match, "image_mismatch")
    )
    findings = with_previous.select(
        "log_pos",
        "source_table",
        "row_id",
        col("last.log_pos").alias("previous_pos"),
        problem.alias("problem"),
    )
    return findings.dropna(subset=["previous_pos", "problem"])


def topic_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message lateness per topic and day, relative to the running maximum timestamp in offset order."""
    messages = read_both_topics(spark, data_dir).select("topic", "msg_offset", "msg_ts")
    with_max_ts = with_running_aggregates(
        messages, ["topic"], ["msg_offset"], newest=running_max("msg_ts")
    )
    lateness_ms = expr("(unix_micros(newest) - unix_micros(msg_ts)) div 1000")
    thresholds = {"over_minute": MINUTE, "over_hour": HOUR, "over_day": DAY}
    return with_max_ts.groupBy("topic", utc_date("msg_ts").alias("msg_date")).agg(
        count("*").alias("messages"),
        *(
            count_if(lateness_ms > seconds * 1000).alias(name)
            for name, seconds in thresholds.items()
        ),
        F.max(lateness_ms).alias("max_lateness_ms"),
    )


def payment_delay_profile(
    spark: SparkSession, data_dir: str, *, waits: Sequence[int] = _DELAY_BUCKET_SECONDS
) -> DataFrame:
    """Compute the share of orders whose first detail arrived within each wait (in seconds) of their first message.

    This shows what a time-bounded join would drop and how many alerts a payment deadline would trigger.
    """
    orders, details = retained_messages(spark, data_dir)
    messages = orders.withColumnRenamed("msg_ts", "ordered_at").unionByName(
        details.withColumnRenamed("msg_ts", "paid_at"), allowMissingColumns=True
    )
    first_timestamps = messages.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.min("paid_at").alias("paid_at")
    )
    metrics = (
        struct(
            lit(wait).alias("wait_seconds"),
            count("*").alias("order_count"),
            count_if(col("paid_at") <= plus_seconds("ordered_at", wait)).alias(
                "paid_in_time"
            ),
        )
        for wait in waits
    )
    wait_stats = first_timestamps.dropna(subset=["order_id", "ordered_at"]).agg(
        array(*metrics).alias("figures")
    )
    return wait_stats.select(inline("figures")).withColumn(
        "share", try_divide("paid_in_time", "order_count")
    )


def lost_message_audit(
    spark: SparkSession, data_dir: str, *, first_day: date = RETENTION_START
) -> DataFrame:
    """Reconcile ids between tables and topics to explain discrepancies between the batch and speed layers.

    ``no_message`` flags an order dated on or after ``first_day``, or one of its details, that has no parseable
    message. ``no_row`` flags an id that is on a topic but missing from its table, since deletes aren't published.
    """
    shop = open_shop(spark, data_dir)
    recent_orders = shop.orders.filter(col("order_date") >= first_day)
    order_messages, detail_messages = retained_messages(spark, data_dir)
    recent_details = build_sale_lines(
        shop, recent_orders, tasks=estimate_num_partitions(recent_orders, shop.details)
    )

    def reconcile_ids(
        topic: str, key: str, stored: DataFrame, expected: DataFrame, sent: DataFrame
    ) -> DataFrame:
        sent = materialize(sent.select(key).dropna())
        num_partitions = estimate_num_partitions(stored, recent_orders, sent)
        # Ids are unique in a table, but a topic may contain any number of duplicates.
        sources = {
            "stored": stored,
            "expected": expected,
            "sent": count_by_key(sent, key, num_partitions),
        }
        tagged_ids = (
            df.select(col(key).alias("row_id"), lit(source).alias("place"))
            for source, df in sources.items()
        )
        presence_flags = (
            reduce(DataFrame.union, tagged_ids)
            .repartition(num_partitions, "row_id")
            .groupBy("row_id")
            .agg(*(some(col("place") == source).alias(source) for source in sources))
        )
        finding = when(col("expected") & ~col("sent"), "no_message").when(
            ~col("stored"), "no_row"
        )
        return presence_flags.select(
            lit(topic).alias("topic"), "row_id", finding.alias("finding")
        ).dropna()

    return reconcile_ids(
        ORDER_TOPIC,
        "order_id",
        stored=shop.orders,
        expected=recent_orders,
        sent=order_messages,
    ).union(
        reconcile_ids(
            DETAIL_TOPIC,
            "detail_id",
            stored=shop.details,
            expected=recent_details,
            sent=detail_messages,
        )
    )


def _read_changes_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six tables' CDC events, adding the row image's id as ``row_id`` and dropping events without one."""
    changes = filter_table_changes(
        read_change_log(spark, data_dir), *SHOP_TABLES
    ).withColumn("row", parse_json_row(row_image(), ID_ONLY_SCHEMA))
    return changes.withColumn("row_id", col("row.id")).dropna(subset="row_id")
