"""Test shuffled columns and partition sizing for jobs that process all sale lines."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from forecourt.audits.feeds import lost_message_audit
from forecourt.audits.sales import dropped_sales_audit
from forecourt.models.anomalies import sale_anomaly_scores
from forecourt.operators import keyed
from forecourt.plain_sql import load_sql
from forecourt.reports.sales import sales_cube
from forecourt.session import session_settings
from tests.comparison import assert_matches_sql, to_sorted_rows
from tests.tables import (
    SUNDAY,
    TINY_SHOP,
    make_detail,
    make_df,
    make_message,
    make_order,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the input columns and partitioning of each shuffle in a DataFrame's plan."""

    def get_shuffles(df):
        df.explain("formatted")
        exchanges = re.findall(
            r"\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
            capsys.readouterr().out,
        )
        return [
            (set(re.findall(r"(\w+)#\d", columns)), partitioning)
            for columns, partitioning in exchanges
        ]

    return get_shuffles


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(keyed, "_MAX_ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def tasks_by(shuffles_of, small_tasks):
    """Return a function that lists explicit partition counts for shuffles on a key, given 100 rows per task at most."""

    def get_partition_counts(df, key):
        pattern = (
            rf"hashpartitioning\({key}#\w+, (?:_salt#\w+, )?(\d+)\), REPARTITION_BY_NUM"
        )
        return [
            int(match[1])
            for _, partitioning in shuffles_of(df)
            if (match := re.match(pattern, partitioning))
        ]

    return get_partition_counts


@pytest.fixture
def shop_with(make_data):
    """Return a factory for datasets with N orders and N details. Every tenth detail references the next order."""

    def write_dataset(num_orders, **tables):
        days = [None, date(2024, 4, 9), date(2024, 5, 31), SUNDAY]
        orders = [(i, days[i // 7 % 4], i % 5 + 1, i % 3) for i in range(num_orders)]
        details = [
            (i, i + (i % 10 == 0), "card", i, 21 + i % 47) for i in range(num_orders)
        ]
        return make_data(
            **TINY_SHOP | {"car_orders": orders, "order_detail": details} | tables
        )

    return write_dataset


@pytest.fixture
def skewed_rows(spark, monkeypatch):
    """Return 6,000 rows: a third with key 7, a third with a null key and the rest with two rows per key."""
    monkeypatch.setattr(keyed, "_KEY_SAMPLE", 1.0)
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id DIV 6 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_group_aggregates_are_correct_when_hot_keys_span_partitions(
    spark, skewed_rows, how
):
    labels = make_df(
        spark,
        [(7, "hot"), (8, "once"), (9, "twice"), (9, "again")],
        "key long, label string",
    )
    aggregates = {"rows": count("*"), "ids": F.sum("id")}
    actual = keyed.with_group_aggregates(skewed_rows, "key", aggregates, labels, how)
    windowed = skewed_rows.withColumns(
        {name: agg.over(Window.partitionBy("key")) for name, agg in aggregates.items()}
    )
    assert to_sorted_rows(actual) == to_sorted_rows(windowed.join(labels, "key", how))

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partitions = set(to_sorted_rows(actual.select("key", spark_partition_id())))
    assert {(7, 0), (7, 1)} <= key_partitions


def test_anomaly_scores_shuffle_lines_once_per_high_cardinality_key_without_labels(
    spark, make_data, shuffles_of
):
    shuffles = shuffles_of(sale_anomaly_scores(spark, make_data(**TINY_SHOP)))
    line_shuffles = [
        (columns, partitioning)
        for columns, partitioning in shuffles
        if "detail_id" in columns
    ]
    for columns, _ in line_shuffles:
        assert not columns & {"make", "model", "category", "log_price", "log_amount"}
    for key in ("product", "user_id"):
        assert sum(f"({key}#" in partitioning for _, partitioning in line_shuffles) == 1


def test_unknown_product_is_scored_against_products_with_null_attributes(
    spark, make_data
):
    products = [
        (1, None, None, 11, None, None, None),
        (2, "Saloon", None, 11, "Arvelo", "Tessary", 2020),
    ]
    sales = [(99, 500), *[(1, 500)] * 20, *[(2, 50_000)] * 40]
    orders = [(i, SUNDAY, product_id, 1) for i, (product_id, _) in enumerate(sales)]
    details = [(i, i, "card", amount, 21) for i, (_, amount) in enumerate(sales)]
    scores = sale_anomaly_scores(
        spark, make_data(products=products, car_orders=orders, order_detail=details)
    )
    assert [
        score < 0.01 for (score,) in to_sorted_rows(scores.select("price_score"))
    ] == [True] * 61


def test_key_counts_are_exact_for_hot_rare_and_null_keys(skewed_rows):
    counts = keyed.count_by_key(skewed_rows, "key", 5)
    assert to_sorted_rows(counts) == to_sorted_rows(skewed_rows.groupBy("key").count())
    assert counts.select(spark_partition_id()).distinct().count() == 5


@pytest.mark.parametrize(("orders", "tasks"), [(200, 4), (600, 12)])
def test_sales_cube_partitions_scale_with_row_count(
    spark, shop_with, tasks_by, orders, tasks
):
    data_dir = shop_with(orders)
    cube = sales_cube(spark, data_dir)
    assert tasks_by(cube, "user_id") == [tasks]
    assert tasks_by(cube, "order_id") == [tasks] * 3
    assert assert_matches_sql(cube, data_dir, load_sql("sales_cube")) > 8


@pytest.mark.parametrize(("orders", "tasks"), [(200, 4), (600, 12)])
@pytest.mark.usefixtures("small_tasks")
def test_dropped_sales_audit_partitions_scale_with_row_count(
    spark, shop_with, shuffles_of, orders, tasks
):
    data_dir = shop_with(orders)
    audit = dropped_sales_audit(spark, data_dir)
    matches = [
        re.match(r"\w+\((?:order_)?id#\w+, (\d+)", partitioning)
        for _, partitioning in shuffles_of(audit)
    ]
    assert [int(match[1]) for match in matches if match] == [tasks] * 4
    assert_matches_sql(audit, data_dir, load_sql("dropped_sales_audit"))
    assert audit.filter("user_view_reason = 'no_detail'").count() == orders // 10


@pytest.mark.parametrize("orders", [200, 1200])
def test_lost_message_audit_partitions_scale_with_row_count(
    spark, shop_with, tasks_by, orders
):
    # Synthetic data: a deleted order that is a hot key in its topic, and a truncated message.
    order_messages = [
        make_message(0, make_order(i)) for i in [*range(150), *[-1] * 1000]
    ] + [make_message(0, b'{"id":')]
    detail_messages = [make_message(0, make_detail(i, i)) for i in range(-2, 150)]
    data_dir = shop_with(
        orders, order_topic=order_messages, detail_topic=detail_messages
    )
    audit = lost_message_audit(spark, data_dir)
    partition_counts = tasks_by(audit, "row_id")
    assert len(partition_counts) == 2 and min(partition_counts) > orders / 100
    assert_matches_sql(audit, data_dir, load_sql("lost_message_audit"))
    assert audit.filter("finding = 'no_row'").count() == 3
