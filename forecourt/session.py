"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_MIN_SPLITTABLE_BYTES = 32 * 2**20


def build_session(
    app_name: str = "forecourt",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # A micro-batch overflows the default codegen cache, so enlarge it and share it across streams.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def over_all_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a DataFrame across all cores if it is too small to be scanned in parallel.

    Rows are partitioned and locally sorted by ``key``. Larger inputs are returned without a shuffle.
    """
    if estimate_size_bytes(df) > _MIN_SPLITTABLE_BYTES:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, key
    ).sortWithinPartitions(key)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
