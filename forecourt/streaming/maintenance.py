"""Incrementally maintained sales totals that handle order and detail updates and deletes in any arrival order.

Each batch finds the affected orders, computes their sale lines before and after the batch, and adds the
delta to the stored totals. The shop's tables are only filtered, never rewritten or fully shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forecourt.functions.sales import is_true, sum_or_zero
from forecourt.operators.changes import filter_table_changes, row_changes
from forecourt.operators.keyed import latest, filter_by_ids
from forecourt.operators.messages import decode_messages
from forecourt.operators.sales import build_sale_lines, get_products_with_inventory
from forecourt.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DETAILS,
    INT,
    ORDERS,
    TEXT,
    TIMESTAMP,
    ShopTable,
    columns,
)
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.journal import Journal
from forecourt.sources.scratch import materialize, create_scratch_folder
from forecourt.sources.shop import Shop
from forecourt.sources.topics import read_both_topics, split_topics
from forecourt.sources.versioned import VersionedTable
from forecourt.streaming.replay import REPLAY_BATCHES, replay
from forecourt.streaming.runner import EVERY_FIVE_SECONDS, Trigger, start_foreach_batch
from forecourt.streaming.state import upsert_sums

# One version of an order or detail row. The version with the greatest (sent_at, position) is the current one.
_ROW_VERSION_SCHEMA = columns(
    is_order=BOOLEAN,
    id=BIGINT,
    sent_at=TIMESTAMP,
    position=BIGINT,
    deleted=BOOLEAN,
    order_id=BIGINT,
    created_at=DATE,
    product_id=BIGINT,
    quantity=INT,
    payment=TEXT,
    total=INT,
)
_ROW = ["is_order", "id"]
_AGE = ["sent_at", "position"]
_MEASURE_TYPES = {"details": BIGINT, "sold": BIGINT, "revenue": BIGINT}


class IncrementalSalesView:
    """Maintains ``details``, ``sold`` and ``revenue`` per ``keys`` over the latest version of each order and detail."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: StructType,
        start: Shop | None = None,
    ):
        self.keys = keys.names
        self.start = start
        self.totals = VersionedTable(
            spark,
            f"{folder}/totals",
            columns(*keys, **_MEASURE_TYPES),
            partition_by="created_at",
        )
        self._journal = Journal(
            f"{folder}/journal", lambda versions: latest(versions, _ROW, _AGE)
        )

    def initialize(self) -> None:
        """Write the totals of the initial snapshot if none exist yet. The snapshot must not change afterwards."""
        if self.start is not None and not self.totals.exists():
            sale_lines = build_sale_lines(self.start).withColumnRenamed(
                "order_date", "created_at"
            )
            self.totals.overwrite(self._sums(sale_lines.withColumn("lines", lit(1))))

    def apply(self, versions: DataFrame, batch_id: int) -> None:
        """Apply a batch of row versions to the totals. Reapplying a batch is a no-op."""
        if self.totals.has_batch(batch_id):
            return
        journal_versions = self._journal.record(versions, batch_id)
        snapshot_dfs = (
            [
                _to_row_versions(self.start.read(table), table)
                for table in (ORDERS, DETAILS)
            ]
            if self.start
            else []
        )
        old_versions = reduce(DataFrame.unionByName, snapshot_dfs, journal_versions)
        all_versions = old_versions.withColumn("is_old", lit(True)).unionByName(
            versions.withColumn("is_old", lit(False))
        )
        deltas = self._sums(
            _compute_sale_line_deltas(_get_affected_versions(all_versions, versions))
        )
        nonzero_deltas = deltas.filter(
            greatest(*(col(name) != 0 for name in _MEASURE_TYPES))
        )
        upsert_sums(
            self.totals,
            nonzero_deltas,
            self.keys,
            batch_id,
            lambda sums: sums.filter(col("details") > 0),
        )

    def _sums(self, sale_lines: DataFrame) -> DataFrame:
        """Aggregate by key. Each input row represents ``lines`` sale lines of one order and their combined ``total``."""
        return sale_lines.groupBy(*self.keys).agg(
            F.sum("lines").alias("details"),
            sum_or_zero(col("lines").cast("bigint") * col("quantity")).alias("sold"),
            sum_or_zero("total").alias("revenue"),
        )


def change_log_to_versions(change_log: DataFrame) -> DataFrame:
    """Convert order and detail changes to rows for ``IncrementalSalesView``, versioned by log position."""
    orders, details = (
        _to_row_versions(
            row_changes(change_log, table).withColumnRenamed("log_pos", "position"),
            table,
        )
        for table in (ORDERS, DETAILS)
    )
    return orders.unionByName(details)


def product_totals_view(shop: Shop, folder: str) -> IncrementalSalesView:
    """Return the view of totals per order date and product, with the shop's tables as its initial snapshot."""
    return IncrementalSalesView(
        shop.spark, folder, columns(created_at=DATE, product_id=BIGINT), start=shop
    )


def start_view_maintenance(
    change_log: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Maintain daily product totals from ``shop``, a fixed snapshot, and the changes that follow it."""
    view = product_totals_view(shop, folder)
    view.initialize()
    return start_foreach_batch(
        change_log_to_versions(change_log), view.apply, folder, trigger, has_state=False
    )


def stream_view_maintenance(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Replay the change log onto the daily product totals and return those with a non-null date and product."""
    shop = open_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "maintained-view")
    replay(
        filter_table_changes(read_change_log(spark, data_dir), ORDERS, DETAILS),
        "log_pos",
        lambda stream, trigger: start_view_maintenance(stream, shop, folder, trigger),
        batches,
    )
    return (
        product_totals_view(shop, folder)
        .totals.read()
        .dropna(subset=["created_at", "product_id"])
    )


def read_corrected_sales(shop: Shop, folder: str) -> DataFrame:
    """Read the corrected live sales for products that currently have an inventory row."""
    totals = _corrected_totals_view(shop.spark, folder).totals
    matched_totals = totals.read().join(
        get_products_with_inventory(shop), "product_id", "left_semi"
    )
    return matched_totals.select(*totals.schema.names).withColumnRenamed(
        "created_at", "order_date"
    )


def start_corrected_sales(
    order_topic: DataFrame,
    detail_topic: DataFrame,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Maintain live sales totals in which duplicate messages count once and updates replace the earlier sale."""
    column_mapping = {"msg_ts": "sent_at", "msg_offset": "position"}
    orders, details = (
        _to_row_versions(
            decode_messages(topic, table)
            .dropna(subset="id")
            .withColumnsRenamed(column_mapping),
            table,
        )
        for topic, table in ((order_topic, ORDERS), (detail_topic, DETAILS))
    )
    view = _corrected_totals_view(order_topic.sparkSession, folder)
    return start_foreach_batch(
        orders.unionByName(details), view.apply, folder, trigger, has_state=False
    )


def stream_corrected_sales(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the topics in arrival order; return corrected sales per order date, product and payment."""
    folder = create_scratch_folder(spark, "corrected-sales")
    replay(
        read_both_topics(spark, data_dir),
        "msg_offset",
        lambda stream, trigger: start_corrected_sales(
            *split_topics(stream), folder, trigger
        ),
        batches,
    )
    return read_corrected_sales(open_shop(spark, data_dir), folder)


def _corrected_totals_view(spark: SparkSession, folder: str) -> IncrementalSalesView:
    return IncrementalSalesView(
        spark, folder, columns(created_at=DATE, product_id=BIGINT, payment=TEXT)
    )


def _to_row_versions(df: DataFrame, table: ShopTable) -> DataFrame:
    """Conform orders or details to ``_ROW_VERSION_SCHEMA``, filling missing columns with nulls."""
    if table is ORDERS:
        df = df.withColumn("order_id", col("id"))
    return df.withColumn("is_order", lit(table is ORDERS)).to(_ROW_VERSION_SCHEMA)


def _get_affected_versions(all_versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Return all versions of the rows needed to compute a batch's old and new sale lines.

    These are the details in the batch, the details of orders in the batch, and every order those details reference.
    """
    orders = all_versions.filter("is_order")
    details = all_versions.filter(~col("is_order"))
    changed_details = batch.filter(~col("is_order"))
    related_details = filter_by_ids(details, "order_id", batch.filter("is_order"))
    details = materialize(
        filter_by_ids(
            details,
            "id",
            related_details.select("id").union(changed_details.select("id")),
        )
    )
    return filter_by_ids(orders, "order_id", details).unionByName(details)


def _compute_sale_line_deltas(versions: DataFrame) -> DataFrame:
    """Return signed sale lines per order and payment method: -1 for those before the batch, +1 for those after."""
    signs = when(col("is_old"), lit([-1, 1])).otherwise(lit([1])).cast("array<bigint>")
    latest_rows = latest(
        versions.withColumn("sign", explode(signs)), [*_ROW, "sign"], _AGE
    )
    active_rows = latest_rows.filter(~is_true(col("deleted")))
    orders = active_rows.filter("is_order").select(
        "sign", "order_id", "created_at", "product_id", "quantity"
    )
    payment_totals = (
        active_rows.filter(~col("is_order"))
        .groupBy("sign", "order_id", "payment")
        .agg(
            F.sum("sign").alias("lines"),
            F.sum(col("sign") * col("total")).alias("total"),
        )
    )
    return orders.join(payment_totals, ["sign", "order_id"])
