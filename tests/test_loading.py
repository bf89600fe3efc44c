"""Tests for CSV uploads and manual inserts. The invalid lines are synthetic."""

import pytest

from forecourt.plans.loading import (
    insert_rows,
    load_inventory,
    load_inventory_csv,
    load_orders,
)
from forecourt.schemas import (
    DETAILS,
    INVENTORY,
    ORDERS,
    PROFILES,
    UPLOAD_LINE_SCHEMA,
    USERS,
)
from forecourt.sources.lake import Lake
from tests.comparison import to_sorted_rows
from tests.tables import MONDAY, TINY_SHOP, make_df


def make_lake(spark, base_dir, *tables):
    lake = Lake(spark, f"{base_dir}/lake")
    for table in tables:
        lake.append(table, make_df(spark, TINY_SHOP[table.name], table.schema))
    return lake


def upload(load_id, file_name, *lines):
    return [
        (load_id, file_name, line_no, text)
        for line_no, text in enumerate(["header", *lines], start=1)
    ]


def test_loads_only_fully_valid_uploads_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    lake = make_lake(spark, tmp_path, USERS, ORDERS, DETAILS)
    rows = upload(1, "order.csv", "1,2,2024-07-01", "99,1,2024-07-01", "1,1,2024-07-01")
    rows += upload(1, "order_detail.csv", "108,21,500,card", '101,22,5,"cash, mostly"')
    rows += upload(2, "order.csv", *["1,1,2024-07-01"] * 3, "1,one,2024-07-01")
    rows += upload(
        2,
        "order_detail.csv",
        "109,21,1,card",
        "107,21,1,card",
        "101,77,1,card",
        "101,77,1,card",
    )
    lines_df = make_df(spark, rows, UPLOAD_LINE_SCHEMA)
    original_append = lake.append

    def fail_on_details(table, df):
        if table is DETAILS:
            raise ConnectionError
        return original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake, "append", fail_on_details)
        load_orders(lines_df, lake, lake, str(tmp_path))
    report_df = load_orders(lines_df, lake, lake, str(tmp_path))

    assert [
        row[1:]
        for row in to_sorted_rows(report_df.select("new_order_id", "status", "loaded"))
    ] == [
        ("ok", True),
        ("ok", True),
        ("ok", False),
        ("unknown_order", False),
        ("unknown_user", False),
        ("malformed", False),
    ]
    assert to_sorted_rows(lake.read_above(ORDERS, 106)) == [
        (107, MONDAY, 1, 2),
        (108, MONDAY, 99, 1),
    ]
    assert to_sorted_rows(lake.read_above(DETAILS, 207)) == [
        (208, 108, "card", 500, 21),
        (209, 101, "cash, mostly", 5, 22),
    ]


def test_inventory_load_is_idempotent_and_quarantines_rejected_lines(spark, tmp_path):
    lake = make_lake(spark, tmp_path, INVENTORY)
    lines_df = make_df(
        spark,
        upload(2, "inventory.csv", "5")
        + upload(1, "inventory.csv", '"-3"\r', " 4", "5,x"),
        UPLOAD_LINE_SCHEMA,
    )
    for _ in range(2):
        load_inventory(lines_df, lake, lake, str(tmp_path))
    assert to_sorted_rows(lake.read(INVENTORY)) == [
        *TINY_SHOP["inventory"],
        (14, -3),
        (15, 5),
        (16, 5),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected")) == [(1, 3, " 4")]


def test_load_fails_on_id_conflict_with_concurrent_write(spark, tmp_path):
    reference_lake = make_lake(spark, tmp_path / "a", INVENTORY)
    target_lake = make_lake(spark, tmp_path / "b", INVENTORY)
    insert_rows(target_lake, INVENTORY, [{"quantity": 1}])
    with pytest.raises(RuntimeError, match="taken the ids"):
        load_inventory(
            make_df(spark, upload(1, "inventory.csv", "5"), UPLOAD_LINE_SCHEMA),
            reference_lake,
            target_lake,
            str(tmp_path),
        )


def test_insert_rows_casts_to_column_types_and_preserves_existing_files(
    spark, tmp_path
):
    lake = make_lake(spark, tmp_path, PROFILES)
    existing_files = set(lake.read(PROFILES).inputFiles())
    assert (
        insert_rows(
            lake,
            PROFILES,
            [{"postcode": 40417, "user_id": "21"}, {"postcode": "00912", "city": ""}],
        )
        == 2
    )
    assert to_sorted_rows(lake.read_above(PROFILES, 23)) == [
        (24, None, None, None, "40417", 21),
        (25, None, "", None, "00912", None),
    ]
    assert existing_files < set(lake.read(PROFILES).inputFiles())

    assert insert_rows(lake, ORDERS, [{"product_id": 1, "created_at": MONDAY}]) == 1
    assert to_sorted_rows(lake.read(ORDERS)) == [(1, MONDAY, 1, None)]


@pytest.mark.parametrize(
    "fault",
    [
        {"colour": "red"},
        {"id": 5},
        {"quantity": "many"},
        {"quantity": 1.5},
        {"quantity": 2**31},
        {"product_id": None},
    ],
    ids=str,
)
def test_insert_rows_rejects_batch_if_any_row_is_invalid(spark, tmp_path, fault):
    with pytest.raises(ValueError):
        insert_rows(
            Lake(spark, str(tmp_path)),
            ORDERS,
            [{"product_id": 1}, {"product_id": 1} | fault],
        )
    assert not any(tmp_path.iterdir())


def test_load_inventory_csv_writes_to_given_target(spark, tmp_path, make_data):
    lake = make_lake(spark, tmp_path, INVENTORY)
    load_inventory_csv(
        spark, make_data(csv_lines=upload(1, "inventory.csv", "7")), target=lake
    )
    assert to_sorted_rows(lake.read(INVENTORY)) == [*TINY_SHOP["inventory"], (14, 7)]
