"""Test that writes are atomic and that cleanup only removes data created by the library."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error, when

from forecourt.schemas import (
    BIGINT,
    DATE,
    INVENTORY,
    ORDERS,
    PARTITIONED_MESSAGE_SCHEMA,
    columns,
)
from forecourt.session import session_settings
from forecourt.sources import lake as lake_module
from forecourt.sources.exports import open_shop
from forecourt.sources.lake import Lake
from forecourt.sources.parquet import append_part, read_folder, write_counted
from forecourt.sources.scratch import create_scratch_folder, scratch_scope
from forecourt.sources.topics import from_kafka_records, stream_kafka_topic, topic_name
from forecourt.sources.uploads import read_upload_folder
from forecourt.sources.versioned import VersionedTable
from tests.comparison import to_sorted_rows
from tests.tables import MONDAY, SATURDAY, SUNDAY, TINY_SHOP, make_df

DATED_SCHEMA = columns(id=BIGINT, day=DATE)


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") < 9, col("id")).otherwise(raise_error("disk full"))
    )


def test_partition_overwrite_preserves_other_partitions_and_open_readers(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), DATED_SCHEMA, partition_by="day")
    assert to_sorted_rows(table.read()) == []
    assert (
        table.overwrite(
            make_df(
                spark,
                [(1, SATURDAY), (2, SUNDAY), (3, None), (4, MONDAY)],
                DATED_SCHEMA,
            )
        )
        == 4
    )
    snapshot = table.read()

    assert (
        table.replace(make_df(spark, [(5, SUNDAY)], DATED_SCHEMA), [None], batch_id=7)
        == 1
    )
    assert to_sorted_rows(table.read()) == [(1, SATURDAY), (4, MONDAY), (5, SUNDAY)]
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert snapshot.count() == 4
    assert table.has_batch(7) and not table.has_batch(8)
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=2024-06-30",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), columns(id=BIGINT))
    for version in range(1, 6):
        table.overwrite(spark.range(version))
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(inject_failure(spark.range(10)))
    assert table.read().count() == 5


def test_writer_expires_only_its_own_superseded_versions(spark, tmp_path):
    previous_run, current_run = (
        VersionedTable(spark, str(tmp_path), columns(id=BIGINT), keep_seconds=0)
        for _ in range(2)
    )
    for table in (previous_run, current_run, current_run, current_run):
        table.overwrite(spark.range(1))
    assert sorted(path.name[:8] for path in tmp_path.glob("write=*")) == [
        "write=v1",
        "write=v3",
        "write=v4",
    ]


def test_append_part_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(PySparkException, match="disk full"):
        append_part(inject_failure(spark.range(10)), str(tmp_path), "batch_id=0")
    assert read_folder(spark, str(tmp_path), columns(id=BIGINT)).count() == 0
    assert [
        append_part(spark.range(3), str(tmp_path), "batch_id=0") for _ in range(2)
    ] == [3, 0]
    assert read_folder(spark, str(tmp_path), columns(id=BIGINT)).count() == 3


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "inside"))
        assert scoped_dir.is_dir() and str(scoped_dir.parent) == spark.conf.get(
            "spark.checkpoint.dir"
        )
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")


def test_session_settings_are_restored(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    with session_settings(spark, dict.fromkeys(keys, "77")):
        assert [spark.conf.get(key) for key in keys] == ["77", "77"]
    assert [spark.conf.get(key, None) for key in keys] == ["2", None]


def test_compaction_preserves_rows_and_supports_later_appends(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    orders = TINY_SHOP["car_orders"]
    make_df(spark, orders[:4], ORDERS.schema).repartition(4).write.parquet(
        lake.folder(ORDERS)
    )
    assert lake.highest_id(ORDERS) == 104
    lake.append(ORDERS, make_df(spark, orders[4:], ORDERS.schema))
    snapshot = lake.read(ORDERS)
    assert lake.orders_of([SUNDAY]).count() == 4

    assert lake.compact(ORDERS) == 6
    assert to_sorted_rows(lake.read(ORDERS)) == to_sorted_rows(snapshot) == orders
    assert sorted(
        Path(file).parent.name for file in lake.read(ORDERS).inputFiles()
    ) == [
        "order_month=2024-06",
        "order_month=unknown",
    ]
    assert lake.highest_id(ORDERS) == 106

    lake.append(ORDERS, make_df(spark, [(107, MONDAY, 1, 1)], ORDERS.schema))
    assert spark.read.parquet(lake.folder(ORDERS)).count() == 7


def test_high_water_mark_includes_externally_appended_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(INVENTORY, make_df(spark, TINY_SHOP["inventory"], INVENTORY.schema))
    make_df(spark, [(14, 1)], INVENTORY.schema).write.mode("append").parquet(
        lake.folder(INVENTORY)
    )
    assert lake.highest_id(INVENTORY) == 14


def test_direct_read_of_superseded_folder_raises_with_new_location(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(INVENTORY, make_df(spark, TINY_SHOP["inventory"], INVENTORY.schema))
    lake.compact(INVENTORY)
    with pytest.raises(Exception, match=r"superseded_by=inventory\.v1"):
        spark.read.parquet(f"{tmp_path}/inventory").count()
    assert spark.read.parquet(f"{tmp_path}/inventory.v1").count() == 3
    assert lake.superseded_folders(INVENTORY) == [f"{tmp_path}/inventory"]


def test_compaction_is_not_committed_on_row_loss(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    lake.append(INVENTORY, make_df(spark, TINY_SHOP["inventory"], INVENTORY.schema))
    # The patch target must match the name under which the lake module imports write_counted.
    monkeypatch.setattr(
        lake_module,
        "write_counted",
        lambda df, path: write_counted(df.filter("id <> 12"), path),
    )
    with pytest.raises(RuntimeError, match="differs"):
        lake.compact(INVENTORY)
    assert [path.name for path in tmp_path.iterdir()] == ["inventory"]


def test_open_shop_raises_on_empty_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_shop(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if i % 50 == 7 else f"line {i}\r" for i in range(3000)]
    (tmp_path / "order.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text("not an upload")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        result = read_upload_folder(spark, str(tmp_path), load_id=9)
    assert to_sorted_rows(result) == [
        (9, "order.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = make_df(
        spark,
        [(b"k", b"v", topic_name(ORDERS), 3, 5, datetime(2024, 6, 30))],
        kafka_schema,
    )
    assert from_kafka_records(records).schema == PARTITIONED_MESSAGE_SCHEMA
    assert to_sorted_rows(
        from_kafka_records(records).select("msg_partition", "msg_offset")
    ) == [(3, 5)]
    assert topic_name(ORDERS) == "dbserver1.myCompany.Orders"


def test_missing_kafka_connector_error_propagates(spark):
    with pytest.raises(AnalysisException, match="kafka"):
        stream_kafka_topic(spark, "broker.invalid:9092", topic_name(ORDERS))
