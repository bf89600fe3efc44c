"""Tests for ingestion, the daily refresh, published views and merges, with hand-computed expected results."""

import pytest

from forecourt.operators.changes import row_changes
from forecourt.operators.mirror import CdcMirror
from forecourt.plans.merges import (
    merge_buyer_profiles,
    merge_order_changes,
    skipped_changes_table,
)
from forecourt.plans.sale_facts import sale_fact_table, sale_facts
from forecourt.schemas import CHANGE_LOG_SCHEMA, INVENTORY
from forecourt.sources.exports import open_shop
from tests.comparison import to_sorted_rows
from tests.tables import SUNDAY, TINY_SHOP, make_change, make_df, make_order

SUNDAY_PRODUCTS = [
    (1, "Arvelo", "Tessary", "Saloon", 4, 200, 6, SUNDAY),
    (2, "Brontal", "Orlune", "Roadster, Fastback", 3, 900, -1, SUNDAY),
    (3, None, "Vantrel", "Saloon", None, 50, None, SUNDAY),
]


@pytest.fixture(scope="module")
def tiny_dir(make_data):
    return make_data(**TINY_SHOP)


def test_sale_facts_with_null_dates_use_unknown_month_partition(
    spark, tiny_dir, tmp_path
):
    assert sale_facts(spark, tiny_dir, output=str(tmp_path)).count() == 7
    assert to_sorted_rows(
        sale_fact_table(spark, str(tmp_path)).read(["unknown"]).select("detail_id")
    ) == [(207,)]


def test_order_merge_is_idempotent_and_quarantines_skipped_changes(
    spark, make_data, tmp_path
):
    # Synthetic change event with a truncated row image.
    truncated_change = make_change(4, "Orders", "u", '{"id":10')
    changes = [
        make_change(2, "Orders", "c", make_order(101, quantity=9)),
        make_change(1, "Orders", "d", make_order(101)),
        truncated_change,
        truncated_change,
    ]
    changes += [
        make_change(3, "Orders", "d", make_order(102)),
        make_change(5, "Orders", "d", make_order(103), database="staging"),
    ]
    data_dir = make_data(car_orders=TINY_SHOP["car_orders"][:3], change_log=changes)
    for _ in range(2):
        merged_df = merge_order_changes(spark, data_dir, output=str(tmp_path))
        assert to_sorted_rows(merged_df) == [
            (101, SUNDAY, 1, 9, 2),
            (103, SUNDAY, 2, 3, None),
        ]
        assert to_sorted_rows(
            skipped_changes_table(spark, str(tmp_path)).read().select("log_pos")
        ) == [(4,)]


def test_deleting_latest_profile_falls_back_to_previous_profile(
    spark, make_data, tmp_path
):
    changes = [
        make_change(1, "User_detail", "d", {"id": 22}),
        make_change(2, "Users", "d", {"id": 22}),
    ]
    data_dir = make_data(**TINY_SHOP, change_log=changes)
    for _ in range(2):
        buyers_df = merge_buyer_profiles(spark, data_dir, output=str(tmp_path))
        assert to_sorted_rows(buyers_df.select("user_id", "profile_id", "country")) == [
            (21, 21, "Veldoria"),
            (23, None, None),
        ]


def test_cdc_mirror_rewrites_only_affected_blocks_and_ignores_stale_changes(
    spark, make_data, tmp_path
):
    shop = open_shop(
        spark, make_data(inventory=[(row_id * 10**9, 1) for row_id in range(40)])
    )
    mirror = CdcMirror(shop, INVENTORY, str(tmp_path), rows_per_block=10)

    def merge_and_list_files(*changes):
        mirror.merge(row_changes(make_df(spark, changes, CHANGE_LOG_SCHEMA), INVENTORY))
        return set(mirror.read().inputFiles())

    files_before = merge_and_list_files(make_change(5, "Inventory", "d", {"id": 0}))
    files_after = merge_and_list_files(
        make_change(4, "Inventory", "u", {"id": 0, "quantity": 7}),
        make_change(6, "Inventory", "c", {"id": 1}),
    )
    assert len(files_before) == 4 and len(files_after - files_before) == 1
    assert to_sorted_rows(mirror.read())[:2] == [(1, None, 6), (10**9, 1, None)]
