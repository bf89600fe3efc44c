"""Tests for streaming job behavior across restarts, crashes and late-arriving messages."""

from pathlib import Path

import pytest

from forecourt.operators.changes import INSERT, change_messages
from forecourt.operators.messages import order_messages
from forecourt.schemas import CHANGE_LOG_SCHEMA
from forecourt.sources.exports import open_shop
from forecourt.sources.topics import read_topic
from forecourt.streaming import buyers, feeds, maintenance, orders, stock, traced
from forecourt.streaming.runner import AVAILABLE_NOW, drain_stream
from tests.comparison import to_sorted_rows
from tests.tables import (
    MONDAY,
    SATURDAY,
    SUNDAY,
    SUNDAY_NOON,
    TINY_SHOP,
    FileStreamSource,
    timestamp_at,
    make_change,
    make_detail,
    drop_last_commit,
    make_df,
    make_message,
    make_order,
    write_tables,
)


@pytest.fixture
def shop(spark, tmp_path):
    return open_shop(spark, write_tables(tmp_path, TINY_SHOP))


@pytest.fixture
def order_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "orders")


@pytest.fixture
def detail_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "details")


@pytest.fixture
def change_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "changes", CHANGE_LOG_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run(tmp_path, folder):
    """Run a job on all available input. With ``crash``, drop the last commit so that batch is replayed on restart."""

    def run_job(start_query, *inputs, crash=False, **options):
        query = start_query(*inputs, folder, AVAILABLE_NOW, **options)
        query.awaitTermination()
        if crash:
            drop_last_commit(tmp_path / "job")
        return query

    return run_job


def test_topic_feed_assigns_contiguous_offsets_per_partition_after_crash(
    spark, change_feed, folder, run
):
    change_feed.send(
        *(
            make_change(log_pos, "Orders", "c", make_order(row_id))
            for log_pos, row_id in [(2, 5), (1, 1), (3, -2)]
        )
    )
    run(traced.start_topic_feed, change_feed.stream, crash=True)
    change_feed.send(
        *[make_change(4, "Orders", "u", make_order(1))] * 2,
        make_change(5, "Orders", "c", {}),
    )
    run(traced.start_topic_feed, change_feed.stream)
    decoded_df = order_messages(
        read_topic(spark, folder, "order_topic"), "msg_partition"
    )
    assert to_sorted_rows(
        decoded_df.select("msg_partition", "msg_offset", "order_id")
    ) == [(0, 0, None), (1, 0, 1), (1, 1, 5), (1, 2, 1), (1, 3, 1), (2, 0, -2)]


def test_bounded_join_keeps_matches_at_and_before_unix_epoch(spark, make_data):
    epoch_minute = -SUNDAY_NOON.timestamp() / 60
    minutes = [epoch_minute - 10**7, epoch_minute, 0]
    order_messages = [
        make_message(minute, make_order(order_id))
        for order_id, minute in enumerate(minutes)
    ]
    detail_messages = [
        make_message(minute, make_detail(order_id, order_id=order_id))
        for order_id, minute in enumerate(minutes)
    ]
    joined_df = orders.stream_join_bounded(
        spark,
        make_data(order_topic=order_messages, detail_topic=detail_messages),
        batches=3,
    )
    assert to_sorted_rows(joined_df.select("paired_at")) == [
        (timestamp_at(minute),) for minute in minutes
    ]


def test_cdc_feed_resumes_without_lost_or_duplicate_messages(
    tmp_path, change_feed, folder
):
    change_feed.send(
        make_change(1, "Orders", "c", make_order(1)),
        make_change(2, "Orders", "d", make_order(1)),
    )
    drain_stream(change_messages(change_feed.stream), folder, "topic")
    drop_last_commit(tmp_path / "job")
    change_feed.send(make_change(3, "Users", "u", {"id": 21}))

    assert to_sorted_rows(
        drain_stream(change_messages(change_feed.stream), folder, "topic").select(
            "log_pos"
        )
    ) == [(1,), (3,)]
    partition_dirs = sorted(
        path.name for path in (tmp_path / "job" / "rows").glob("topic=*")
    )
    assert partition_dirs == [
        "topic=dbserver1.myCompany.Orders",
        "topic=dbserver1.myCompany.Users",
    ]


def test_insert_only_changes_convert_to_kafka_records(spark):
    changes_df = make_df(
        spark,
        [
            make_change(1, "Users", "c", {"id": 5}),
            make_change(2, "Users", "u", {"id": 5}),
        ],
        CHANGE_LOG_SCHEMA,
    )
    records_df = feeds.to_kafka_records(change_messages(changes_df, ops=[INSERT]))
    assert to_sorted_rows(records_df) == [
        ("dbserver1.myCompany.Users", '{"id":5}', '{"id": 5}')
    ]


def test_quarantine_preserves_raw_bytes_and_forwards_valid_messages(
    spark, order_feed, detail_feed, folder, run
):
    # Synthetic payload that is not valid UTF-8.
    order_feed.send(make_message(0, make_order(1)), make_message(0, b"\xff\x00"))
    detail_feed.send(make_message(0, make_detail(1, order_id=1)))
    topic_streams = {
        "order_topic": order_feed.stream,
        "detail_topic": detail_feed.stream,
    }
    run(feeds.start_quarantine, topic_streams, crash=True)
    run(feeds.start_quarantine, topic_streams)

    assert to_sorted_rows(
        spark.read.parquet(f"{folder}/quarantine").select("msg_value", "reason")
    ) == [(b"\xff\x00", "not_object")]
    assert to_sorted_rows(
        spark.read.parquet(f"{folder}/order_topic").select("id", "created_at")
    ) == [(1, SUNDAY)]
    assert to_sorted_rows(
        spark.read.parquet(f"{folder}/detail_topic").select("id", "total")
    ) == [(1, 100)]


def test_inventory_mirror_resumes_and_stale_updates_do_not_restore_deleted_rows(
    shop, change_feed, folder, run
):
    change_feed.send(
        make_change(5, "Inventory", "d", {"id": 11}),
        make_change(6, "Inventory", "u", {"id": 12, "quantity": 1}),
    )
    run(stock.start_inventory_mirror, change_feed.stream, shop, crash=True)
    change_feed.send(
        *(
            make_change(row_id - 10, "Inventory", "u", {"id": row_id, "quantity": 9})
            for row_id in (11, 12, 13)
        )
    )
    run(stock.start_inventory_mirror, change_feed.stream, shop)
    assert to_sorted_rows(stock.inventory_mirror(shop, folder).read()) == [
        (12, 1, 6),
        (13, 9, 3),
    ]


def test_stock_alerts_account_for_earlier_batches_and_are_not_duplicated(
    spark, shop, order_feed, folder, run
):
    order_feed.send(
        make_message(0, make_order(1, quantity=6)),
        make_message(1, make_order(2, product_id=2, quantity=2)),
    )
    run(stock.start_stock_alerts, order_feed.stream, shop, crash=True)
    order_feed.send(
        make_message(2, make_order(1, quantity=6)),
        make_message(3, make_order(3, quantity=5)),
        make_message(4, make_order(4, product_id=2)),
    )
    run(stock.start_stock_alerts, order_feed.stream, shop)
    assert to_sorted_rows(stock.read_stock_alerts(spark, folder)) == [
        (SUNDAY, 1, 3, timestamp_at(3), -1),
        (SUNDAY, 2, 2, timestamp_at(1), 0),
    ]


def test_bounded_join_matches_hot_key_only_within_time_bound(spark, make_data):
    hours = range(10_000)
    order_messages = [make_message(60 * hour, make_order(1)) for hour in hours]
    detail_messages = [
        make_message(60 * hour, make_detail(1, order_id=1)) for hour in hours
    ]
    assert (
        orders.stream_join_bounded(
            spark, make_data(order_topic=order_messages, detail_topic=detail_messages)
        ).count()
        == 29_998
    )


def test_unpaid_order_alert_is_emitted_once_after_deadline(
    spark, order_feed, detail_feed, folder, run
):
    order_feed.send(
        make_message(0, make_order(1)),
        make_message(50, make_order(2)),
        make_message(55, make_order(3)),
        make_message(70, make_order(4)),
    )
    detail_feed.send(make_message(-5000, make_detail(1, order_id=5)))
    run(orders.start_unpaid_alerts, order_feed.stream, detail_feed.stream, crash=True)
    assert to_sorted_rows(
        orders.read_unpaid_alerts(spark, folder).select("order_id", "deadline")
    ) == [(1, timestamp_at(60))]

    order_feed.send(
        make_message(80, make_order(1)),
        make_message(81, make_order(5)),
        make_message(-90, make_order(6)),
    )
    detail_feed.send(
        make_message(110, make_detail(2, order_id=2)),
        make_message(116, make_detail(3, order_id=3)),
    )
    run(orders.start_unpaid_alerts, order_feed.stream, detail_feed.stream)
    assert to_sorted_rows(
        orders.read_unpaid_alerts(spark, folder).select("order_id")
    ) == [(1,), (3,), (6,)]
    assert to_sorted_rows(
        orders.pending_orders_table(spark, folder).read().select("order_id")
    ) == [(4,)]


def test_live_user_view_deduplicates_details_keeping_earliest(
    spark, shop, detail_feed, folder, run
):
    detail_feed.send(
        make_message(5, make_detail(1, order_id=1, total=999)),
        make_message(0, make_detail(1, order_id=1, total=100)),
    )
    run(buyers.start_user_view, detail_feed.stream, shop, crash=True)
    detail_feed.send(
        make_message(9, make_detail(1, order_id=1, total=555)),
        make_message(9, make_detail(2, order_id=2, total=20)),
    )
    run(buyers.start_user_view, detail_feed.stream, shop)
    assert to_sorted_rows(buyers.live_user_table(spark, folder).read()) == [
        (SUNDAY, 21, "Ada Quill", "Lunmark", 2, 120)
    ]


def test_late_payment_merges_two_sessions_across_midnight(
    spark, detail_feed, folder, run
):
    detail_feed.send(
        *(
            make_message(minute, make_detail(minute, order_id=1))
            for minute in (690, 750, 781)
        )
    )
    run(buyers.start_buyer_sessions, detail_feed.stream, crash=True)
    detail_feed.send(make_message(720, make_detail(720, order_id=1)))
    run(buyers.start_buyer_sessions, detail_feed.stream)
    assert to_sorted_rows(buyers.session_table(spark, folder).read()) == [
        (21, timestamp_at(690), timestamp_at(750), 3, 300, MONDAY),
        (21, timestamp_at(781), timestamp_at(781), 1, 100, MONDAY),
    ]


def test_finds_heavy_hitters_when_products_outnumber_counters(
    spark, order_feed, folder, run
):
    order_feed.send(
        *(
            make_message(0, make_order(1, product_id))
            for product_id in [*[1] * 130, *range(10, 25_000), *[2] * 190]
        )
    )
    run(orders.start_heavy_products, order_feed.stream, crash=True)
    order_feed.send(
        *(
            make_message(0, make_order(1, product_id))
            for product_id in [*range(25_000, 44_565), *[1] * 125, *[3] * 5000]
        )
    )
    run(orders.start_heavy_products, order_feed.stream)
    assert to_sorted_rows(orders.heavy_hitters_table(spark, folder).read()) == [
        (1, pytest.approx(255, abs=50), 50_000),
        (3, pytest.approx(5000, abs=50), 50_000),
    ]


def test_view_maintenance_retracts_stale_rows_without_rewriting_other_partitions(
    shop, change_feed, folder, run
):
    sales_view = maintenance.product_totals_view(shop, folder)
    sales_view.initialize()
    saturday_files = sales_view.totals.read([SATURDAY]).inputFiles()
    change_feed.send(
        make_change(7, "Orders", "u", make_order(102, quantity=5, day=MONDAY)),
        make_change(8, "Order_detail", "d", {"id": 204}),
    )
    run(maintenance.start_view_maintenance, change_feed.stream, shop, crash=True)
    change_feed.send(
        make_change(3, "Orders", "d", make_order(102)),
        make_change(9, "Order_detail", "u", make_detail(205, order_id=105, total=1)),
    )
    run(maintenance.start_view_maintenance, change_feed.stream, shop)

    assert to_sorted_rows(sales_view.totals.read([SUNDAY, MONDAY])) == [
        (SUNDAY, 4, 2, 2, 71),
        (MONDAY, 1, 2, 10, 200),
    ]
    assert sales_view.totals.read([SATURDAY]).inputFiles() == saturday_files
