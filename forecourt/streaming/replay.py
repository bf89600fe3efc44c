"""Replay historical data through a streaming job to backfill its output."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from forecourt.session import session_settings
from forecourt.sources import files
from forecourt.sources.parquet import write_counted
from forecourt.sources.scratch import create_scratch_folder, scratch_scope
from forecourt.streaming.runner import AS_SOON_AS_POSSIBLE, Trigger

REPLAY_BATCHES = 2

# Limits how much data is reprocessed when a batch fails.
_ROWS_PER_BATCH = 2_000_000_000

# Batch boundaries are chosen from this many quantiles, computed in the same pass as the row count.
_NUM_QUANTILES = 1200

# Skip the no-data micro-batches between ranges, which would only advance the watermark.
_REPLAY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def replay(
    history: DataFrame,
    order_by: str,
    start_query: Callable[[DataFrame, Trigger], StreamingQuery],
    num_batches: int,
) -> None:
    """Feed all of ``history``, in order, to the query that ``start_query`` launches, then stop the query.

    Rows are range-partitioned on the numeric or timestamp column ``order_by`` into ``num_batches`` roughly equal
    ranges, or more if the history is very large. Equal values stay in the same range. Each range is one micro-batch
    of any number of files, read in parallel, so rows are ordered across batches but not within a batch.
    """
    spark = history.sparkSession
    sort_key = col(order_by).cast("double")
    probabilities = from_json(
        lit(str([step / _NUM_QUANTILES for step in range(_NUM_QUANTILES)])),
        "array<double>",
    )
    row_count, quantiles = history.agg(
        count("*"), percentile_approx(sort_key, probabilities, 4 * _NUM_QUANTILES)
    ).first()
    num_batches = max(num_batches, math.ceil(row_count / _ROWS_PER_BATCH))
    boundaries = (
        [
            quantiles[_NUM_QUANTILES * index // num_batches]
            for index in range(1, num_batches)
        ]
        if quantiles
        else []
    )
    batch_number = size(
        F.filter(
            lit(boundaries).cast("array<double>"), lambda boundary: sort_key > boundary
        )
    )

    with scratch_scope():
        staging_dir = create_scratch_folder(spark, "replay")
        source_dir = create_scratch_folder(spark, "inbox")
        write_counted(
            history.withColumn("replay_batch", batch_number),
            staging_dir,
            "replay_batch",
        )
        stream = (
            spark.readStream.schema(history.schema)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir)
        )
        with session_settings(spark, _REPLAY_SETTINGS):
            query = start_query(stream, AS_SOON_AS_POSSIBLE)
        try:
            for index in files.list_numeric_suffixes(
                spark, staging_dir, "replay_batch="
            ):
                files.move(
                    spark,
                    f"{staging_dir}/replay_batch={index}",
                    f"{source_dir}/{index}",
                )
                query.processAllAvailable()
        finally:
            query.stop()
