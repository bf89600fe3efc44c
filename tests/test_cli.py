"""Tests for the CLI commands, chained as a scheduler would run them."""

import json

import pytest

from forecourt.cli import main
from forecourt.plans.erasure import ACCOUNT_CHANGES
from forecourt.schemas import PROFILES, USERS
from forecourt.sources.lake import Lake
from tests.comparison import to_sorted_rows
from tests.tables import TINY_SHOP, make_change, make_detail, make_message, make_order


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        capsys.readouterr()
        main(command.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_ingest(spark, make_data, tmp_path, capsys):
    main(
        f"ingest users --shop {make_data(**TINY_SHOP)} --lake {tmp_path}".split(), spark
    )
    assert json.loads(capsys.readouterr().out) == {"users": 3}


def test_feed(spark, make_data, tmp_path):
    data_dir = make_data(change_log=[make_change(1, "Orders", "c", make_order(7))])
    main(f"feed --changes {data_dir} --folder {tmp_path} --once".split(), spark)
    assert spark.read.parquet(f"{tmp_path}/rows").first().row_id == 7


def test_speed_and_dashboard(spark, make_data, tmp_path, capsys):
    topics = {
        "order_topic": [make_message(0, make_order(1))],
        "detail_topic": [make_message(0, make_detail(1, order_id=1, total=4321))],
    }
    data_dir = make_data(**TINY_SHOP, **topics)
    main(
        f"speed --topics {data_dir} --shop {data_dir} --folder {tmp_path} --once".split(),
        spark,
    )
    main(
        f"dashboard --view {tmp_path} --day 2024-06-30 --category Saloon".split(), spark
    )
    assert "4321" in capsys.readouterr().out


def test_feed_speed_and_dashboard_end_to_end(make_data, tmp_path, run):
    products = [
        (i, "Saloon", None, 11, "Arvelo", f"Model {i}", 2020) for i in range(30)
    ]
    changes = [
        make_change(i, "Orders", "c", make_order(i, product_id=i)) for i in range(30)
    ]
    changes += [
        make_change(100 + i, "Order_detail", "c", make_detail(i + 1, order_id=i))
        for i in range(30)
    ]
    data_dir = make_data(**TINY_SHOP | {"products": products, "change_log": changes})
    run(f"feed --changes {data_dir} --folder {tmp_path}/topics --partitions 3 --once")
    run(
        f"speed --topics {tmp_path}/topics --shop {data_dir} --folder {tmp_path}/speed --once"
    )

    full_output = run(f"dashboard --view {tmp_path}/speed --day 2024-06-30")
    assert (
        full_output.count("leftover") == 30
        and "== models" in full_output
        and "== categories" in full_output
    )
    assert "... and 25 more" in run(
        f"dashboard --view {tmp_path}/speed --day 2024-06-30 --rows 5"
    )


def test_erasure_redacts_only_deleted_accounts_and_is_idempotent(
    spark, make_data, tmp_path, run
):
    changes = [
        make_change(
            1, "User_detail", "u", {"id": 22, "user_id": 21, "city": "Zutarstad"}
        ),
        *[make_change(2, "Users", "d", {"id": 21, "email": "ada@example.org"})] * 2,
        make_change(3, "Users", "d", {"id": 22}),
        make_change(4, "Users", "c", {"id": 22}),
    ]
    data_dir = make_data(**TINY_SHOP, change_log=changes)
    lake = Lake(spark, str(tmp_path))
    for table in ("users", "user_detail"):
        run(f"ingest {table} --shop {data_dir} --lake {tmp_path}")
    first, second = (
        json.loads(run(f"erase --changes {data_dir} --lake {tmp_path}"))
        for _ in range(2)
    )

    superseded_dirs = [
        f"{tmp_path}/{name}" for name in ("users", "userDetail", "accountChanges")
    ]
    assert first == second == {"folders_to_remove": superseded_dirs}
    assert to_sorted_rows(lake.read(USERS)) == [
        (21, None, None, None, None),
        *TINY_SHOP["users"][1:],
    ]
    assert to_sorted_rows(lake.read(PROFILES).select("city", "user_id")) == [
        (None, 21),
        (None, 21),
        ("Norelwick", 22),
    ]
    assert to_sorted_rows(
        lake.read(ACCOUNT_CHANGES)
        .dropna("all", subset=["before_row", "after_row"])
        .select("id")
    ) == [
        (3,),
        (4,),
    ]
    assert json.loads(run(f"ingest users --shop {data_dir} --lake {tmp_path}")) == {
        "users": 0
    }
