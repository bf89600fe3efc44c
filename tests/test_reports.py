"""Test reports with no SQL equivalent against brute-force results or their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from forecourt.audits.tables import lake_profile
from forecourt.plain_sql import load_sql
from forecourt.reports.buyers import approx_rolling_buyers, linked_accounts
from forecourt.reports.loyalty import next_purchase_rank
from forecourt.reports.sales import approx_total_quantiles
from forecourt.reports.stock import stock_allocation
from forecourt.schemas import SHOP_TABLES
from forecourt.streaming.orders import stream_heavy_products
from tests.brute_force import (
    find_connected_components,
    power_iteration,
    allocate_sequentially,
)
from tests.comparison import to_sorted_rows, run_sql
from tests.tables import read_rows

SALES_JOIN_SQL = "order_detail d JOIN car_orders o ON o.id = d.order_id JOIN products p ON p.id = o.product_id"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_stock_allocation(spark, data_dir):
    query = """
        SELECT o.id, i.id, o.quantity, greatest(i.quantity, 0)
        FROM car_orders o JOIN products p ON p.id = o.product_id JOIN inventory i ON i.id = p.inventory_id
        WHERE o.quantity > 0"""
    assert to_sorted_rows(stock_allocation(spark, data_dir)) == allocate_sequentially(
        to_sorted_rows(run_sql(data_dir, query))
    )


def test_linked_accounts(spark, data_dir):
    emails = {
        row[0]: (row[1] or "").strip(" ").encode().lower()
        for row in read_rows(data_dir, "users")
    }
    users_by_match_key = defaultdict(set)
    for user_id, email in emails.items():
        users_by_match_key[email or user_id].add(user_id)
    for _, address, _, country, postcode, user_id in read_rows(data_dir, "user_detail"):
        if address and postcode and country and user_id in emails:
            users_by_match_key[address, postcode, country].add(user_id)
    households = find_connected_components(
        emails,
        [
            edge
            for users in users_by_match_key.values()
            for edge in combinations(users, 2)
        ],
    )

    sizes = Counter(households.values())
    revenue = Counter()
    for *_, amount, user_id in read_rows(data_dir, "order_detail"):
        revenue[households.get(user_id)] += amount
    expected = sorted(
        (user_id, root, sizes[root], revenue[root])
        for user_id, root in households.items()
    )
    assert to_sorted_rows(linked_accounts(spark, data_dir)) == expected


def test_next_purchase_rank(spark, data_dir):
    query = f"SELECT DISTINCT user_id, o.created_at, order_id, product_id FROM {SALES_JOIN_SQL} WHERE o.created_at NOT NULL"
    purchases = to_sorted_rows(run_sql(data_dir, query))
    transitions = Counter(
        (a[3], b[3]) for a, b in pairwise(purchases) if a[0] == b[0] and a[3] != b[3]
    )
    expected = power_iteration(
        [row[0] for row in read_rows(data_dir, "products")], transitions, 20
    )
    assert dict(to_sorted_rows(next_purchase_rank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-10
    )


def test_rolling_buyer_estimates_are_within_tolerance(spark, data_dir):
    buyers = defaultdict(lambda: defaultdict(list))
    query = f"SELECT make, o.created_at, user_id FROM {SALES_JOIN_SQL} WHERE make NOT NULL AND o.created_at NOT NULL"
    for make, day, user_id in to_sorted_rows(run_sql(data_dir, query)):
        buyers[make][day].append(user_id)

    expected = []
    for make, by_day in buyers.items():
        for day, users in by_day.items():
            window_users = {
                user
                for other_day in by_day
                if 0 <= (day - other_day).days < 28
                for user in by_day[other_day]
            }
            expected.append(
                (
                    make,
                    day,
                    len(users),
                    approx_count(len(set(users))),
                    approx_count(len(window_users)),
                )
            )
    assert to_sorted_rows(approx_rolling_buyers(spark, data_dir)) == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts = defaultdict(list)
    for category, payment, amount in to_sorted_rows(
        run_sql(data_dir, f"SELECT category, payment, total FROM {SALES_JOIN_SQL}")
    ):
        amounts[category, payment].append(amount)

    result = to_sorted_rows(approx_total_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(values)) for key, values in amounts.items()
    ]
    for category, payment, count, *estimates in result:
        values = amounts[category, payment]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            rank = values.index(estimate)
            assert rank <= (quantile + 0.005) * count + 1
            assert rank + values.count(estimate) >= (quantile - 0.005) * count - 1


def test_all_heavy_hitters_are_reported_within_error_bounds(spark, data_dir):
    query = f"SELECT product_id FROM ({load_sql('order_messages')}) WHERE product_id NOT NULL"
    counts = Counter(
        product_id for (product_id,) in to_sorted_rows(run_sql(data_dir, query))
    )
    reported = to_sorted_rows(stream_heavy_products(spark, data_dir))
    total = counts.total()
    assert {row[0] for row in reported} >= {
        product for product, count in counts.items() if count > 0.005 * total
    }
    for product_id, estimate, reported_total in reported:
        assert counts[product_id] >= 0.004 * total and reported_total == total
        assert estimate == pytest.approx(counts[product_id], abs=0.001 * total)


def test_lake_profile_reports_exact_counts_and_approximate_cardinality(spark, data_dir):
    expected = []
    for table in SHOP_TABLES:
        rows = read_rows(data_dir, table.name)
        for index, name in enumerate(table.schema.names):
            values = [row[index] for row in rows]
            counts = (
                len(values),
                values.count(None),
                values.count(""),
                approx_count(len(set(values) - {None})),
            )
            expected.append((table.name, name, *counts))
    assert to_sorted_rows(lake_profile(spark, data_dir)) == sorted(expected)
