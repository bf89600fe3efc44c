"""Helpers for building small test datasets and streams. All names, addresses and messages are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import (
    CHANGE_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    SHOP_TABLES,
    UPLOAD_LINE_SCHEMA,
)

SCHEMAS = {table.name: table.schema for table in SHOP_TABLES} | {
    "order_topic": MESSAGE_SCHEMA,
    "detail_topic": MESSAGE_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
    "csv_lines": UPLOAD_LINE_SCHEMA,
}

SATURDAY = date(2024, 6, 29)
SUNDAY = date(2024, 6, 30)
MONDAY = date(2024, 7, 1)
SUNDAY_NOON = datetime(2024, 6, 30, 12, tzinfo=UTC)

# A shop dataset small enough to compute the expected views by hand. Rows follow schema column order.
TINY_SHOP = {
    "inventory": [(11, 10), (12, 2), (13, None)],
    "products": [
        (1, "Saloon", date(2020, 1, 1), 11, "Arvelo", "Tessary", 2020),
        (2, "Roadster, Fastback", None, 12, "Brontal", "Orlune", 2021),
        (3, "Saloon", date(2020, 1, 3), 13, None, "Vantrel", None),
        (4, "Estate", date(2020, 1, 4), 99, "Arvelo", "No Stock Row", 2019),
    ],
    "users": [
        (21, "ada@example.org", "Ada", "Quill", "ada"),
        (22, "bo@example.org", "Bo", None, "bo"),
        (23, "cy@example.org", "Cy", "Profileless", "cy"),
    ],
    "user_detail": [
        (21, "1 Old Road", "Norelwick", "Veldoria", "00100", 21),
        (22, "2 New Road", "Zutarstad", "Lunmark", "00200", 21),
        (23, "3 Quay", "Norelwick", "Veldoria", "00100", 22),
    ],
    "car_orders": [
        (101, SATURDAY, 1, 1),
        (102, SUNDAY, 1, 2),
        (103, SUNDAY, 2, 3),
        (104, SUNDAY, 3, None),
        (105, SUNDAY, 4, 1),
        (106, None, 1, 7),
    ],
    "order_detail": [
        (201, 101, "card", 100, 21),
        (202, 102, "card", 120, 21),
        (203, 102, "cash", 80, 22),
        (204, 103, "financing", 900, 21),
        (205, 104, "card", 50, 23),
        (206, 105, "card", 70, 22),
        (207, 106, "card", 700, 22),
    ],
}

_offsets = count(1)


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def timestamp_at(minutes: float) -> datetime:
    """Return SUNDAY_NOON plus `minutes` as a naive timestamp, to match collected results."""
    return (SUNDAY_NOON + timedelta(minutes=minutes)).replace(tzinfo=None)


def make_message(minutes: float, value: Mapping | bytes | None) -> tuple:
    """Build a message published `minutes` after SUNDAY_NOON. Offsets increase with each call."""
    encoded = json.dumps(value).encode() if isinstance(value, Mapping) else value
    return next(_offsets), None, encoded, SUNDAY_NOON + timedelta(minutes=minutes)


def make_order(
    order_id: int, product_id: int = 1, quantity: int | None = 1, day: date = SUNDAY
) -> dict:
    return {
        "created_at": (day - date(1970, 1, 1)).days,
        "id": order_id,
        "product_id": product_id,
        "quantity": quantity,
    }


def make_detail(
    detail_id: int,
    order_id: int,
    total: int = 100,
    payment: str | None = "card",
    user_id: int = 21,
) -> dict:
    return {
        "id": detail_id,
        "order_id": order_id,
        "payment": payment,
        "total": total,
        "user_id": user_id,
    }


def make_change(
    log_pos: int, table: str, op: str, row: Mapping | str, database: str = "myCompany"
) -> tuple:
    row_image = row if isinstance(row, str) else json.dumps(row)
    return (
        log_pos,
        database,
        table,
        op,
        SUNDAY_NOON,
        *((row_image, None) if op == "d" else (None, row_image)),
    )


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = MESSAGE_SCHEMA
    ):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self._file_numbers = count()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows: tuple) -> None:
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{next(self._file_numbers)}.parquet",
        )


def drop_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
