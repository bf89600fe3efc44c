"""Streaming inventory jobs: a CDC mirror of the inventory table, sales with point-in-time stock, and stockout alerts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    greatest,
    lit,
    some,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.clock import utc_date
from forecourt.functions.sales import is_true, remaining_stock, sum_or_zero
from forecourt.operators.changes import (
    change_messages,
    filter_table_changes,
    row_changes,
)
from forecourt.operators.history import row_states, with_state_as_of
from forecourt.operators.keyed import join_dimension
from forecourt.operators.messages import decode_detail_messages, order_messages
from forecourt.operators.mirror import CdcMirror
from forecourt.operators.ordered import with_running_aggregates, total
from forecourt.operators.pairing import detail_tallies, order_tallies
from forecourt.operators.sales import get_sold_products_with_inventory
from forecourt.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DETAILS,
    INVENTORY,
    ORDERS,
    TIMESTAMP,
    columns,
)
from forecourt.sources.exports import open_shop, read_change_log
from forecourt.sources.parquet import append_part, read_folder
from forecourt.sources.scratch import materialize, create_scratch_folder
from forecourt.sources.shop import Shop
from forecourt.sources.topics import ORDER_TOPIC, read_topic
from forecourt.sources.versioned import VersionedTable
from forecourt.streaming.pairs import BusyOrders, LivePairs
from forecourt.streaming.replay import REPLAY_BATCHES, replay
from forecourt.streaming.runner import EVERY_FIVE_SECONDS, Trigger, start_foreach_batch
from forecourt.streaming.speed import speed_table
from forecourt.streaming.state import deduplicate_messages

log = logging.getLogger(__name__)

STOCK_ALERT_SCHEMA = columns(
    view_date=DATE,
    product_id=BIGINT,
    order_id=BIGINT,
    alerted_at=TIMESTAMP,
    leftover=BIGINT,
)
_DAILY_STATE_SCHEMA = columns(
    view_date=DATE, product_id=BIGINT, units=BIGINT, alerted=BOOLEAN
)


def inventory_mirror(shop: Shop, folder: str) -> CdcMirror:
    """Return the CDC mirror of the inventory table stored under ``folder``."""
    return CdcMirror(shop, INVENTORY, f"{folder}/inventory")


def start_inventory_mirror(
    change_log: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Merge each batch of inventory changes into the mirror. Changes may arrive in any order."""
    mirror = inventory_mirror(shop, folder)
    return start_foreach_batch(
        row_changes(change_log, INVENTORY),
        mirror.merge,
        folder,
        trigger,
        has_state=False,
    )


def stream_inventory_mirror(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Replay the change log into a mirror of the inventory table and return its rows."""
    shop = open_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "inventory-mirror")
    replay(
        filter_table_changes(read_change_log(spark, data_dir), INVENTORY),
        "log_pos",
        lambda stream, trigger: start_inventory_mirror(stream, shop, folder, trigger),
        batches,
    )
    return inventory_mirror(shop, folder).read()


def start_live_stock_view(
    change_log: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
    hot_keys: BusyOrders = BusyOrders(),
) -> StreamingQuery:
    """Run the full speed layer from the change log, which must arrive in log order.

    Changes are converted to order and detail messages and joined as in the speed view. Each pair is stored
    with the stock level as of its log position, so the view doesn't depend on batch timing.
    """
    view = speed_table(shop.spark, folder)
    mirror = inventory_mirror(shop, folder)
    live_pairs = LivePairs(shop.spark, folder, hot_keys)
    product_cols = ["product_id", "make", "model", "category"]

    def save_batch(batch: DataFrame, batch_id: int) -> None:
        # The mirror is written last, so it holds the pre-batch stock levels until this batch is committed.
        if mirror.stored.has_batch(batch_id):
            return
        changes = batch.dropna(subset="stock_change").select("stock_change.*")
        sales = live_pairs.sales(batch, batch_id).select("*", "slot.*").drop("slot")
        enriched_sales = join_dimension(
            sales, shop.products.select(*product_cols, "inventory_id"), "product_id"
        )
        view_rows = (
            with_state_as_of(
                enriched_sales,
                "inventory_id",
                row_states(mirror.read(), changes, "quantity"),
            )
            .dropna(subset="state")
            .groupBy(
                "view_date",
                *product_cols,
                "payment",
                col("state.quantity").alias("inv_quantity"),
            )
            .agg(
                *(F.sum(name).alias(name) for name in ("pair_count", "sold", "revenue"))
            )
            .withColumn("created_at", current_timestamp())
        )
        log.info(
            "live stock view: batch %d wrote %d rows",
            batch_id,
            view.append(view_rows, batch_id),
        )
        mirror.merge(changes, batch_id)

    order_topic, detail_topic = _change_log_to_topics(change_log)
    slot = struct(
        col("msg_offset").alias("log_pos"), utc_date("msg_ts").alias("view_date")
    )
    paired_stream = live_pairs.stream(
        order_tallies(order_messages(order_topic), slot),
        detail_tallies(decode_detail_messages(detail_topic), slot),
    )
    stock_changes = row_changes(change_log, INVENTORY).select(
        struct("*").alias("stock_change")
    )
    return start_foreach_batch(
        paired_stream.unionByName(stock_changes, allowMissingColumns=True),
        save_batch,
        folder,
        trigger,
    )


def speed_view_live_stock(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the change log through the speed layer; return sales per day, product and stock level."""
    shop = open_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "live-stock")
    changes = filter_table_changes(
        read_change_log(spark, data_dir), ORDERS, DETAILS, INVENTORY
    )
    hot_keys = BusyOrders.in_history(*_change_log_to_topics(changes))
    replay(
        changes,
        "log_pos",
        lambda stream, trigger: start_live_stock_view(
            stream, shop, folder, trigger, hot_keys
        ),
        batches,
    )
    return (
        speed_table(spark, folder)
        .read()
        .groupBy("view_date", "product_id", "inv_quantity")
        .agg(sum_or_zero("Sold").alias("sold"), sum_or_zero("Revenue").alias("revenue"))
        .withColumn("leftover", remaining_stock("inv_quantity", "sold"))
    )


def read_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stockout alerts stored under ``folder``."""
    return read_folder(spark, f"{folder}/alerts", STOCK_ALERT_SCHEMA)


def start_stock_alerts(
    order_topic: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = EVERY_FIVE_SECONDS,
) -> StreamingQuery:
    """Alert once per day and product, on the first order that exhausts the stock.

    As on the dashboard, each day starts from the full stock. A return doesn't retract an alert, and a
    restart doesn't duplicate one.
    """
    spark = shop.spark
    keys = ["view_date", "product_id"]
    state_table = VersionedTable(
        spark, f"{folder}/units", _DAILY_STATE_SCHEMA, partition_by="view_date"
    )

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        previous_state = state_table.read(
            orders.agg(collect_set("view_date")).first()[0]
        )
        part_name = f"batch_id={batch_id}"
        append_part(
            _detect_stockouts(
                orders, previous_state, get_sold_products_with_inventory(shop, orders)
            ),
            f"{folder}/alerts",
            part_name,
        )

        new_alerts = read_folder(
            spark, f"{folder}/alerts/{part_name}", STOCK_ALERT_SCHEMA
        ).select(*keys, lit(True).alias("alerted"))
        units_sold = orders.select(
            *keys, col("quantity").alias("units"), lit(False).alias("alerted")
        )
        combined_state = previous_state.unionByName(units_sold).unionByName(
            new_alerts, allowMissingColumns=True
        )
        state_table.replace(
            combined_state.groupBy(*keys).agg(
                sum_or_zero("units").alias("units"), some("alerted").alias("alerted")
            ),
            batch_id=batch_id,
        )

    orders = deduplicate_messages(
        order_messages(order_topic).drop("order_date"), "order_id"
    )
    return start_foreach_batch(
        orders.withColumn("view_date", utc_date("msg_ts")),
        process_batch,
        folder,
        trigger,
        "update",
    )


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, *, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the order topic and return the order that exhausted the stock, per day and product."""
    shop = open_shop(spark, data_dir)
    folder = create_scratch_folder(spark, "stock-alerts")
    replay(
        read_topic(spark, data_dir, ORDER_TOPIC),
        "msg_ts",
        lambda stream, trigger: start_stock_alerts(stream, shop, folder, trigger),
        batches,
    )
    return read_stock_alerts(spark, folder)


def _change_log_to_topics(change_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert the change log to order and detail messages, using log positions as offsets."""
    orders, details = (
        change_messages(filter_table_changes(change_log, table)).withColumnRenamed(
            "log_pos", "msg_offset"
        )
        for table in (ORDERS, DETAILS)
    )
    return orders, details


def _detect_stockouts(
    orders: DataFrame, previous_state: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first order in a batch that exhausts the stock, for each day and product not yet alerted.

    Running totals are computed only for products whose demand, ignoring returns, would exhaust the stock.
    """
    keys = ["view_date", "product_id"]
    at_risk_products = (
        orders.groupBy(*keys)
        .agg(F.sum(greatest("quantity", lit(0))).alias("demand"))
        .join(products, "product_id")
        .join(previous_state, keys, "left")
        .withColumn("opening", col("inv_quantity") - coalesce("units", lit(0)))
        .filter(~is_true(col("alerted")) & (col("demand") >= col("opening")))
        .select(*keys, "opening")
    )
    running_totals = with_running_aggregates(
        materialize(join_dimension(orders, at_risk_products, keys)),
        keys,
        ["msg_ts", "msg_offset"],
        taken=total("quantity"),
    )
    first_stockout = F.min(
        struct(col("msg_ts").alias("alerted_at"), "msg_offset", "order_id", "leftover")
    )
    stockouts = running_totals.withColumn(
        "leftover", remaining_stock("opening", "taken")
    ).filter(col("leftover") <= 0)
    return (
        stockouts.groupBy(*keys)
        .agg(first_stockout.alias("first"))
        .select(*keys, "first.*")
        .select(*STOCK_ALERT_SCHEMA.names)
    )
