"""Load uploaded CSV files and manually entered rows into the shop tables.

New rows get consecutive ids above the table's maximum id, so concurrent inserts are not safe during a load.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, greatest, lit, when
from pyspark.sql.types import StructType

from forecourt.functions.csv_fields import (
    parse_csv_fields,
    strict_cast,
    has_valid_quoting,
    strip_carriage_return,
)
from forecourt.operators.keyed import join_dimension
from forecourt.operators.ordered import assign_ids, with_running_aggregates, total
from forecourt.schemas import (
    BIGINT,
    DATE,
    DETAILS,
    INT,
    INVENTORY,
    ORDERS,
    TEXT,
    ShopTable,
    columns,
)
from forecourt.sources import files
from forecourt.sources.exports import open_shop
from forecourt.sources.lake import Lake
from forecourt.sources.parquet import append_part
from forecourt.sources.scratch import materialize, create_scratch_folder
from forecourt.sources.shop import Shop, WritableShop
from forecourt.sources.uploads import read_upload_lines

log = logging.getLogger(__name__)

# The leading fields of each upload file type, matched by position. The header line is ignored.
FILE_SCHEMAS: dict[str, StructType] = {
    "order.csv": columns(product_id=BIGINT, quantity=INT, created_at=DATE),
    "order_detail.csv": columns(
        order_id=BIGINT, user_id=BIGINT, total=INT, payment=TEXT
    ),
    "inventory.csv": columns(quantity=INT),
}

_LINE_KEY = ["load_id", "line_no"]


def validate_order_upload(lines: DataFrame, shop: Shop) -> DataFrame:
    """Join each upload's orders and details by line number, assign ids to both, and validate each pair.

    ``status`` is ``malformed``, ``unknown_user``, ``unknown_order`` or ``ok``, and ``loaded`` is true when
    all pairs in the upload are ok. A detail keeps its original ``order_id``, which must reference an
    existing order or one in the same upload. Unmatched lines are ignored.
    """
    pairs = materialize(
        _parse_lines(lines, "order.csv").join(
            _parse_lines(lines, "order_detail.csv"), _LINE_KEY
        )
    )
    pairs = materialize(
        assign_ids(
            pairs,
            _LINE_KEY,
            new_order_id=shop.highest_id(ORDERS),
            detail_id=shop.highest_id(DETAILS),
        )
    )
    id_ranges = pairs.groupBy("load_id").agg(
        F.min("new_order_id").alias("first_id"), F.max("new_order_id").alias("last_id")
    )

    users = _get_referenced_keys(pairs, shop.users, "user_id").withColumn(
        "user_exists", lit(True)
    )
    orders = _get_referenced_keys(pairs, shop.orders, "order_id").withColumn(
        "order_exists", lit(True)
    )
    fields = FILE_SCHEMAS["order.csv"].names + FILE_SCHEMAS["order_detail.csv"].names
    status = (
        when(greatest(*(col(name).isNull() for name in fields)), "malformed")
        .when(col("user_exists").isNull(), "unknown_user")
        .when(
            col("order_exists").isNull()
            & ~col("order_id").between(col("first_id"), col("last_id")),
            "unknown_order",
        )
        .otherwise("ok")
    )
    enriched = pairs
    for key, lookup in {
        "user_id": users,
        "order_id": orders,
        "load_id": id_ranges,
    }.items():
        enriched = join_dimension(enriched, lookup, key, "left", keys_like=pairs)
    validated = materialize(
        enriched.select(
            *_LINE_KEY,
            "new_order_id",
            *FILE_SCHEMAS["order.csv"].names,
            "detail_id",
            *FILE_SCHEMAS["order_detail.csv"].names,
            status.alias("status"),
        )
    )
    upload_results = validated.groupBy("load_id").agg(
        every(col("status") == "ok").alias("loaded")
    )
    return join_dimension(validated, upload_results, "load_id")


def load_orders(
    lines: DataFrame, shop: Shop, target: WritableShop, report_dir: str
) -> DataFrame:
    """Append the orders, then the details, of fully valid uploads. Return every pair's validation result.

    Ids and foreign keys are checked against ``shop``, which is usually the same as ``target``. The results
    are written to ``report_dir`` before anything is appended. Rerunning with the same directory is
    idempotent: an interrupted load resumes with the same ids, and a completed load appends nothing.
    """
    target.require_own_ids(ORDERS)
    target.require_own_ids(DETAILS)
    report_path = f"{report_dir}/pairs"
    if not files.exists(shop.spark, report_path):
        append_part(validate_order_upload(lines, shop), report_dir, "pairs")
    pairs = shop.spark.read.parquet(report_path)

    for table, id_column in ((ORDERS, "new_order_id"), (DETAILS, "detail_id")):
        _append_missing(
            target, table, pairs.filter("loaded").withColumnRenamed(id_column, "id")
        )
    return pairs


def load_inventory(
    lines: DataFrame, shop: Shop, target: WritableShop, report_dir: str
) -> DataFrame:
    """Append an inventory row for each valid stock count. Return every line, with a null id if rejected.

    ``shop``, ``target`` and ``report_dir`` work as in ``load_orders``. Rejected lines are written, with their
    raw text, to ``<report_dir>/rejected``.
    """
    target.require_own_ids(INVENTORY)
    report_path = f"{report_dir}/lines"
    is_valid = col("quantity").isNotNull()
    if not files.exists(shop.spark, report_path):
        data_lines = _get_data_lines(lines, "inventory.csv")
        counts = materialize(
            data_lines.select(
                *_LINE_KEY,
                "line_text",
                *parse_csv_fields(col("text"), FILE_SCHEMAS["inventory.csv"]),
            )
        )
        append_part(counts.filter(~is_valid).drop("quantity"), report_dir, "rejected")
        numbered = with_running_aggregates(
            counts.drop("line_text"),
            [],
            _LINE_KEY,
            accepted=total(is_valid.cast("int")),
        )
        new_id = when(is_valid, col("accepted") + (shop.highest_id(INVENTORY) or 0))
        append_part(
            numbered.select(*_LINE_KEY, new_id.alias("id"), "quantity"),
            report_dir,
            "lines",
        )
    results = shop.spark.read.parquet(report_path)

    _append_missing(target, INVENTORY, results.filter(is_valid))
    return results


def insert_rows(
    target: WritableShop, table: ShopTable, rows: Sequence[Mapping[str, Any]]
) -> int:
    """Append manually entered rows with the next consecutive ids, and return the row count.

    Values are matched by column name and cast to the column's type; omitted columns are null. An unknown
    column, a failed cast or a missing required value raises ``ValueError``, and nothing is written.
    """
    target.require_own_ids(table)
    settable_columns = [name for name in table.schema.names if name != "id"]
    if unknown_columns := sorted(
        {name for row in rows for name in row} - set(settable_columns)
    ):
        raise ValueError(
            f"{table.name} has no settable column named {', '.join(unknown_columns)}"
        )

    rows_with_ids = [
        {**row, "id": row_id}
        for row_id, row in enumerate(rows, start=(target.highest_id(table) or 0) + 1)
    ]
    string_arrays = {
        name: pa.array(
            [
                None if row.get(name) is None else str(row[name])
                for row in rows_with_ids
            ],
            pa.string(),
        )
        for name in table.schema.names
    }
    typed_df = target.spark.createDataFrame(pa.table(string_arrays)).select(
        *(
            strict_cast(col(field.name), field.dataType).alias(field.name)
            for field in table.schema
        )
    )
    for input_row, typed_row in zip(rows_with_ids, typed_df.collect()):
        for name in table.schema.names:
            if typed_row[name] is None and (
                input_row.get(name) is not None or name in table.required
            ):
                raise ValueError(
                    f"{input_row.get(name)!r} doesn't fit {table.name}.{name}"
                )
    return target.append(table, typed_df.coalesce(1))


def bulk_load_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    target: WritableShop | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the fully valid order uploads in ``data_dir`` into ``target``, and write validation results to ``output``.

    Without a target, the uploads are validated against the tables in ``data_dir``, and only the new rows are
    written to the lake at ``<output>/lake``.
    """
    return _run_upload_load(load_orders, spark, data_dir, target, output)


def load_inventory_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    target: WritableShop | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load uploaded stock counts as new inventory rows. See ``bulk_load_orders`` for ``target`` and ``output``."""
    return _run_upload_load(load_inventory, spark, data_dir, target, output)


def _run_upload_load(
    load_fn: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    target: WritableShop | None,
    output: str | None,
) -> DataFrame:
    output = output or create_scratch_folder(spark, "load")
    lines = read_upload_lines(spark, data_dir)
    return load_fn(
        lines,
        target or open_shop(spark, data_dir),
        target or Lake(spark, f"{output}/lake"),
        output,
    )


def _get_data_lines(lines: DataFrame, file_name: str) -> DataFrame:
    data_lines = lines.filter((col("file_name") == file_name) & (col("line_no") > 1))
    return data_lines.withColumn("text", strip_carriage_return("line_text"))


def _parse_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse a file's lines into typed fields. All fields are null for a line with invalid quoting."""
    sanitized = _get_data_lines(lines, file_name).withColumn(
        "text", when(has_valid_quoting(col("text")), col("text"))
    )
    return sanitized.select(
        *_LINE_KEY, *parse_csv_fields(col("text"), FILE_SCHEMAS[file_name])
    )


def _get_referenced_keys(pairs: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the parent keys that an upload references. For a small upload, this avoids a full table shuffle."""
    return parent_df.select(key).join(pairs.select(key).distinct(), key)


def _append_missing(target: WritableShop, table: ShopTable, df: DataFrame) -> None:
    """Append rows with preassigned ids, unless a previous attempt already appended them."""
    df = df.to(table.schema)
    high_watermark = target.highest_id(table)
    first_id = None if high_watermark is None else df.agg(F.min("id")).first()[0]
    if first_id is None or first_id > high_watermark:
        log.info("%s: appended %d rows", table.name, target.append(table, df))
    elif not df.exceptAll(target.read_above(table, first_id - 1)).isEmpty():
        raise RuntimeError(
            f"other rows have taken the ids that this load reserved in {table.name}"
        )
