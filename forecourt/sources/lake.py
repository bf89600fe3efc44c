"""Parquet data lake with one append-only dataset per shop table.

    <root>/inventory/load_run=1/...
    <root>/orders/load_run=2/order_month=2024-06/...
    <root>/orders.v1/...                  orders after the first compaction

A table's current dataset is its highest-versioned folder, as reported by ``Lake.folder`` and the ``locate``
command. Datasets are plain Parquet. To prevent stale reads, each superseded folder gets a marker file that makes
new reads fail and points to the next version.

Loads and compactions are committed with a single rename, so the file system must support atomic directory
renames, as HDFS and object stores with a hierarchical namespace do.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from forecourt.functions.clock import month_label, is_in_dates
from forecourt.schemas import INT, ORDERS, TEXT, ShopTable, columns
from forecourt.sources import files
from forecourt.sources.parquet import create_empty_df, staging_folder, write_counted
from forecourt.sources.shop import WritableShop


class Lake(WritableShop):
    """Shop tables ingested into the data lake. Each dataset supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root

    def folder(self, table: ShopTable) -> str:
        """Return the path of the table's current dataset."""
        return self._generation_folder(table, self._generation(table))

    def read(self, table: ShopTable) -> DataFrame:
        return self.read_stored(table).select(*table.schema.names)

    def read_stored(self, table: ShopTable) -> DataFrame:
        """Read a table with its storage metadata: ``load_run``, ``file_path`` and, for orders, ``order_month``.

        Files that external tools appended directly to the folder are included, with a null ``load_run``.
        """
        folder = self.folder(table)
        schema = columns(
            *table.schema,
            load_run=INT,
            **dict.fromkeys(_partition_columns(table), TEXT),
        )
        reader = self.spark.read.schema(schema).option("basePath", folder)
        matched_globs = [
            path
            for path in (f"{folder}/load_run=*", f"{folder}/*.parquet")
            if files.glob_paths(self.spark, path)
        ]
        if not matched_globs:
            return create_empty_df(self.spark, columns(*schema, file_path=TEXT))
        paths = matched_globs if len(matched_globs) > 1 else [folder]
        dfs = [
            reader.parquet(path).select(*schema.names, "_metadata.file_path")
            for path in paths
        ]
        return reduce(DataFrame.unionByName, dfs)

    def orders_of(self, days: Sequence[date]) -> DataFrame:
        months = sorted({day.isoformat()[:7] for day in days})
        partition_filter = col("order_month").isin(months) | col("order_month").isNull()
        return self._as_orders(
            self.read_stored(ORDERS).filter(
                partition_filter & is_in_dates("created_at", days)
            )
        )

    def highest_id(self, table: ShopTable) -> int | None:
        """Return the maximum id, or None if the table is empty.

        Ids increase across loads, so only the latest load and any files outside a load are scanned.
        """
        folder = self.folder(table)
        reader = self.spark.read.schema(table.schema)
        paths = [f"{folder}/load_run={self._last_run(table)}", f"{folder}/*.parquet"]
        id_dfs = [
            reader.parquet(path).select("id")
            for path in paths
            if files.glob_paths(self.spark, path)
        ]
        return (
            reduce(DataFrame.union, id_dfs).agg(F.max("id")).first()[0]
            if id_dfs
            else None
        )

    def follow_source(self, table: ShopTable) -> None:
        """Write a marker recording that the table's ids are assigned by a source database."""
        if not files.exists(self.spark, self._source_mark(table)):
            files.write_text(self.spark, self._source_mark(table), "")

    def require_own_ids(self, table: ShopTable) -> None:
        if files.exists(self.spark, self._source_mark(table)):
            raise ValueError(
                f"{table.name} in {self.root} is fed by ingest, which would skip the source's rows with the ids"
                " given out here; load into the source database instead"
            )

    def append(self, table: ShopTable, rows: DataFrame) -> int:
        """Append rows as the next ``load_run``, without a shuffle. Empty input does not create a load."""
        with staging_folder(self.spark, self.root) as staging_path:
            row_count = write_counted(
                _with_partition_columns(table, rows),
                staging_path,
                *_partition_columns(table),
            )
            if row_count:
                files.move(
                    self.spark,
                    staging_path,
                    f"{self.folder(table)}/load_run={self._last_run(table) + 1}",
                )
        return row_count

    def compact(self, table: ShopTable, corrected_df: DataFrame | None = None) -> int:
        """Compact a dataset into a few large files, validate and commit the new version, and return its row count.

        The old folder is retained for in-flight readers. All rows are assigned the latest ``load_run``.
        If given, ``corrected_df`` replaces the stored rows and must preserve their ids.
        """
        rows = self.read(table) if corrected_df is None else corrected_df
        partition_by = _partition_columns(table)
        compacted_df = (
            _with_partition_columns(table, rows)
            .hint("rebalance", *partition_by)
            .sortWithinPartitions(*partition_by, "id")
        )
        with staging_folder(self.spark, self.root) as staging_path:
            load_path = f"{staging_path}/load_run={max(self._last_run(table), 1)}"
            row_count = write_counted(compacted_df, load_path, *partition_by)
            staged_df = self.spark.read.schema(table.schema).parquet(load_path)
            if _compute_fingerprint(table, staged_df) != _compute_fingerprint(
                table, self.read(table) if corrected_df is None else corrected_df
            ):
                raise RuntimeError(
                    f"the compacted copy of {table.name} differs from the dataset, which stays in use"
                )
            files.move(
                self.spark,
                staging_path,
                self._generation_folder(table, self._generation(table) + 1),
            )
        for folder, successor in pairwise(
            [*self.superseded_folders(table), self.folder(table)]
        ):
            marker_path = (
                f"{folder}/superseded_by={successor.rpartition('/')[2]}/notice.parquet"
            )
            if not files.exists(self.spark, marker_path):
                files.write_text(
                    self.spark, marker_path, f"This dataset goes on in {successor}\n"
                )
        return row_count

    def superseded_folders(self, table: ShopTable) -> list[str]:
        """Return the paths of older dataset versions that still exist, for cleanup by a retention job."""
        old_folders = (
            self._generation_folder(table, generation)
            for generation in range(self._generation(table))
        )
        return [folder for folder in old_folders if files.exists(self.spark, folder)]

    def _source_mark(self, table: ShopTable) -> str:
        return f"{self.root}/_ingested/{table.lake_folder}"

    def _generation(self, table: ShopTable) -> int:
        return max(
            files.list_numeric_suffixes(
                self.spark, self.root, f"{table.lake_folder}.v"
            ),
            default=0,
        )

    def _generation_folder(self, table: ShopTable, generation: int) -> str:
        return f"{self.root}/{table.lake_folder}" + (
            f".v{generation}" if generation else ""
        )

    def _last_run(self, table: ShopTable) -> int:
        return max(
            files.list_numeric_suffixes(self.spark, self.folder(table), "load_run="),
            default=0,
        )


def _partition_columns(table: ShopTable) -> list[str]:
    return ["order_month"] if table.name == ORDERS.name else []


def _with_partition_columns(table: ShopTable, rows: DataFrame) -> DataFrame:
    rows = rows.to(table.schema)
    return (
        rows.withColumn("order_month", month_label("created_at"))
        if _partition_columns(table)
        else rows
    )


def _compute_fingerprint(table: ShopTable, rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    return rows.agg(
        count("*"), F.sum(xxhash64(*table.schema.names).cast("decimal(38,0)"))
    ).first()
