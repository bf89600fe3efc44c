"""Parquet I/O helpers, including staging for atomic writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from forecourt.session import session_settings, get_shuffle_partitions
from forecourt.sources import files

# Opening a file has a fixed cost regardless of row count, so prevent AQE from coalescing small writes
# that span many partitions into a single task.
_WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with an explicit schema, returning an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_subfolders(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given folders under ``base_path``, deriving partition columns from their paths."""
    if not paths:
        return create_empty_df(spark, schema)
    # Cap partition discovery parallelism, which would otherwise launch one listing task per folder.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    with session_settings(spark, listing_conf):
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )


def write_counted(df: DataFrame, path: str, *partition_by: str) -> int:
    """Append ``df`` without repartitioning and return the row count, collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def write_balanced(df: DataFrame, path: str, partition_by: str) -> int:
    """Rebalance and write evenly sized files: one for each small partition, several for each large one."""
    with session_settings(df.sparkSession, _WRITE_PARALLELISM_SETTINGS):
        return write_counted(df.hint("rebalance", partition_by), path, partition_by)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder hidden from readers of ``parent``. Anything left in it is deleted on exit."""
    folder = files.ManagedFolder(spark, parent, "_staging")
    try:
        yield folder.path
    finally:
        folder.remove()


def append_part(df: DataFrame, dataset_path: str, partition_dir: str) -> int:
    """Atomically append ``df`` to a dataset as the subfolder ``partition_dir`` and return the row count.

    The write is idempotent: if the subfolder already exists, it is left unchanged and 0 is returned.
    """
    spark = df.sparkSession
    if files.exists(spark, f"{dataset_path}/{partition_dir}"):
        return 0
    with staging_folder(spark, dataset_path) as staging_path:
        row_count = write_counted(df, staging_path)
        files.move(spark, staging_path, f"{dataset_path}/{partition_dir}")
    return row_count
