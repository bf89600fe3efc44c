"""Readers for a data directory with one Parquet file or dataset per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.schemas import CHANGE_LOG_SCHEMA, SHOP_TABLES, ShopTable
from forecourt.sources import files
from forecourt.sources.lake import Lake
from forecourt.sources.shop import Shop

# Cap the micro-batch size when reading a backlog, to limit reprocessing after a restart.
_MAX_BATCH_BYTES = 256 * 2**30


def read_export(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, **options: str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_export(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, **options: str
) -> DataFrame:
    """Read an export as a stream that also picks up files added later.

    Uses a glob pattern because the file stream source rejects a direct path to a single file.
    """
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet")
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=_MAX_BATCH_BYTES, **options
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "change_log", CHANGE_LOG_SCHEMA)


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_export(spark, data_dir, "change_log", CHANGE_LOG_SCHEMA)


class ExportedShop(Shop):
    """Shop tables backed by Parquet exports in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir

    def read(self, table: ShopTable) -> DataFrame:
        return read_export(self.spark, self.data_dir, table.name, table.schema)


def open_shop(spark: SparkSession, path: str) -> Shop:
    """Open the shop at ``path``, detecting whether it is a data directory or a lake root."""
    export_names = ",".join(table.name for table in SHOP_TABLES)
    if files.glob_paths(spark, f"{path}/{{{export_names}}}.parquet"):
        return ExportedShop(spark, path)
    dataset_names = ",".join(table.lake_folder for table in SHOP_TABLES)
    if files.glob_paths(spark, f"{path}/{{{dataset_names}}}*"):
        return Lake(spark, path)
    raise FileNotFoundError(f"{path} holds neither exported shop tables nor a lake")
