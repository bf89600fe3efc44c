"""Shared helpers for starting streaming queries and running them to completion."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.session import is_local, session_settings
from forecourt.sources.parquet import read_folder
from forecourt.sources.scratch import create_scratch_folder, scratch_scope

Trigger = Mapping[str, Any]
BatchHandler = Callable[[DataFrame, int], None]

EVERY_FIVE_SECONDS: Trigger = {"processingTime": "5 seconds"}
AS_SOON_AS_POSSIBLE: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# State holds one row per order, far too much for the JVM heap. These apply unless the session overrides them.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    trigger: Trigger,
    output_mode: str = "append",
    has_state: bool = True,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, checkpointing to ``<folder>/checkpoint``.

    After a crash the last batch is retried with the same id, so ``handler`` must be idempotent.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the handler runs ordinary batch queries.
        with scratch_scope(), session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            try:
                batch.persist()
                if has_state:
                    # State is committed only when the batch is fully consumed, which the handler might not do.
                    batch.count()
                handler(batch, batch_id)
            finally:
                batch.unpersist()

    return start_writer(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        folder,
        trigger,
    )


def start_parquet_sink(
    stream: DataFrame, folder: str, trigger: Trigger, *partition_by: str
) -> StreamingQuery:
    """Append a stream's rows, exactly once, to the Parquet dataset ``<folder>/rows``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{folder}/rows")
        .partitionBy(*partition_by)
    )
    return start_writer(stream.sparkSession, writer, folder, trigger)


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a stream writer with its checkpoint in ``<folder>/checkpoint``."""
    settings = _STATE_STORE_SETTINGS | (
        _local_settings(spark) if is_local(spark) else {}
    )
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def drain_stream(
    stream: DataFrame, folder: str | None = None, *partition_by: str
) -> DataFrame:
    """Write all available data to Parquet, resuming from any checkpoint in ``folder``, and return the full output."""
    spark = stream.sparkSession
    folder = folder or create_scratch_folder(spark, "stream")
    start_parquet_sink(stream, folder, AVAILABLE_NOW, *partition_by).awaitTermination()
    return read_folder(spark, f"{folder}/rows", stream.schema)


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings. Spark's defaults would open 200 state stores and spawn a process per rename."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
