"""Tests for change log and topic reports, with hand-computed expected results."""

from datetime import date

from forecourt.audits.drift import topic_schema_drift
from forecourt.audits.feeds import (
    ingest_backlog,
    lost_message_audit,
    payment_delay_profile,
)
from forecourt.plans.merges import labels_at_sale
from forecourt.reports.bridge import revenue_bridge
from forecourt.reports.stock import stockout_periods
from tests.comparison import to_sorted_rows
from tests.tables import (
    TINY_SHOP,
    timestamp_at,
    make_change,
    make_detail,
    make_message,
    make_order,
)


def test_backlog_counts_distinct_live_rows_above_high_water_mark(spark, make_data):
    operations = [("c", 14), ("u", 14), ("c", 15), ("c", 16), ("d", 16), ("c", 5)]
    changes = [
        make_change(log_pos, "Inventory", op, {"id": row_id})
        for log_pos, (op, row_id) in enumerate(operations)
    ]
    data_dir = make_data(
        inventory=TINY_SHOP["inventory"],
        change_log=[*changes, make_change(9, "Users", "c", {"id": 1})],
    )
    assert to_sorted_rows(ingest_backlog(spark, data_dir)) == [
        ("inventory", 13, 2, 15),
        ("users", None, 1, 1),
    ]


def test_payment_delay_is_measured_from_first_order_message_to_first_detail(
    spark, make_data
):
    order_messages = [
        *(make_message(0, make_order(order_id)) for order_id in (1, 2, 3, 4)),
        make_message(30, make_order(3)),
    ]
    payments = [(-5, 1), (1, 2), (31, 3), (90, 2), (0, 9)]
    detail_messages = [
        make_message(minute, make_detail(minute, order_id))
        for minute, order_id in payments
    ]
    profile_df = payment_delay_profile(
        spark,
        make_data(order_topic=order_messages, detail_topic=detail_messages),
        waits=[0, 60, 3600],
    )
    assert to_sorted_rows(profile_df) == [
        (0, 4, 1, 0.25),
        (60, 4, 2, 0.5),
        (3600, 4, 3, 0.75),
    ]


def test_audit_distinguishes_lost_messages_from_deleted_rows(spark, make_data):
    tables = {
        "car_orders": TINY_SHOP["car_orders"][:2],
        "order_detail": TINY_SHOP["order_detail"][:3],
    }
    order_messages = [
        make_message(0, make_order(101)),
        make_message(0, make_order(900)),
    ]
    detail_messages = [make_message(0, make_detail(202, order_id=102))]
    assert to_sorted_rows(
        lost_message_audit(
            spark,
            make_data(
                **tables, order_topic=order_messages, detail_topic=detail_messages
            ),
        )
    ) == [
        ("detail_topic", 201, "no_message"),
        ("detail_topic", 203, "no_message"),
        ("order_topic", 102, "no_message"),
        ("order_topic", 900, "no_row"),
    ]


def test_orders_use_point_in_time_product_labels(spark, make_data):
    changes = [
        make_change(log_pos, "Orders", "c", make_order(log_pos))
        for log_pos in (1, 3, 5)
    ]
    changes += [
        make_change(2, "Products", "u", {"id": 1, "make": "Renamed"}),
        make_change(4, "Products", "d", {"id": 1}),
    ]
    labelled_df = labels_at_sale(spark, make_data(**TINY_SHOP, change_log=changes))
    assert to_sorted_rows(labelled_df.select("order_id", "was_listed", "make")) == [
        (1, True, "Arvelo"),
        (3, True, "Renamed"),
        (5, False, None),
    ]


def test_stockout_starts_at_zero_stock_and_ends_on_restock(spark, make_data):
    stock_updates = [
        make_change(n, "Inventory", "u", {"id": 11, "quantity": stock})
        for n, stock in enumerate([0, -1, 4, 0])
    ]
    changes = [(*row[:4], timestamp_at(10 * row[0]), *row[5:]) for row in stock_updates]
    periods_df = stockout_periods(
        spark, make_data(inventory=[(11, 10), (12, 0)], change_log=changes)
    ).drop("period_no")
    assert to_sorted_rows(periods_df) == [
        (11, timestamp_at(0), timestamp_at(20), 1200),
        (11, timestamp_at(30), None, None),
        (12, None, None, None),
    ]


def test_schema_drift_counts_each_top_level_field_by_its_last_value(spark, make_data):
    # The malformed messages are synthetic test data.
    drifted_payload = b' {"id":"x","\\u0069d":1e2, "ID":{"quantity":[1,2]},"quantity":null,"":[","],"product_id":%s} '
    drifted_payload %= b"9" * 1200
    order_messages = [
        make_message(0, make_order(1)),
        make_message(5, make_order(2)),
        make_message(7, drifted_payload),
        make_message(8, b"{}"),
        make_message(9, b'{"id":1'),
    ]
    actual = to_sorted_rows(
        topic_schema_drift(spark, make_data(order_topic=order_messages)).drop("topic")
    )
    assert actual == [
        ("", "array", False, 1, timestamp_at(7), timestamp_at(7)),
        ("ID", "object", False, 1, timestamp_at(7), timestamp_at(7)),
        ("created_at", "integer", True, 2, timestamp_at(0), timestamp_at(5)),
        ("created_at", "missing", True, 2, timestamp_at(7), timestamp_at(8)),
        ("id", "decimal", True, 1, timestamp_at(7), timestamp_at(7)),
        ("id", "integer", True, 2, timestamp_at(0), timestamp_at(5)),
        ("id", "missing", True, 1, timestamp_at(8), timestamp_at(8)),
        ("product_id", "integer", True, 3, timestamp_at(0), timestamp_at(7)),
        ("product_id", "missing", True, 1, timestamp_at(8), timestamp_at(8)),
        ("quantity", "integer", True, 2, timestamp_at(0), timestamp_at(5)),
        ("quantity", "missing", True, 1, timestamp_at(8), timestamp_at(8)),
        ("quantity", "null", True, 1, timestamp_at(7), timestamp_at(7)),
    ]


def test_revenue_bridge_splits_change_into_volume_price_new_and_lost(spark, make_data):
    # (month, product_id, units, amount). The make is Arvelo for products 1 and 4, and Brontal for product 2.
    sales = [(4, 1, 3, 100), (5, 1, 1, 50), (4, 4, 1, 7), (5, 2, 1, 9), (7, 2, 1, 11)]
    orders = [
        (n, date(2024, month, 9), product_id, units)
        for n, (month, product_id, units, _) in enumerate(sales)
    ]
    details = [(n, n, "card", amount, 21) for n, (*_, amount) in enumerate(sales)]
    assert to_sorted_rows(
        revenue_bridge(
            spark,
            make_data(**TINY_SHOP | {"car_orders": orders, "order_detail": details}),
        )
    ) == [
        (date(2024, 5, 1), "Arvelo", 107, -66, 16, 0, 7, 50),
        (date(2024, 5, 1), "Brontal", 0, 0, 0, 9, 0, 9),
        (date(2024, 6, 1), "Arvelo", 50, 0, 0, 0, 50, 0),
        (date(2024, 6, 1), "Brontal", 9, 0, 0, 0, 9, 0),
        (date(2024, 7, 1), "Brontal", 0, 0, 0, 11, 0, 11),
    ]
