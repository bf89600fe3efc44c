"""State that streaming jobs keep across micro-batches: deduplication keys and running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, struct

from forecourt.functions.sales import sum_or_zero
from forecourt.sources.scratch import materialize_measured
from forecourt.sources.versioned import VersionedTable


def deduplicate_messages(messages: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, keeping the earliest message per non-null ``key``. Requires ``update`` output mode.

    ``dropDuplicates`` alone would keep an arbitrary message from the first batch and shuffle every duplicate.
    Aggregating first keeps the earliest by timestamp and offset, and shuffles one row per task and key.
    """
    value_cols = [
        name for name in messages.columns if name not in (key, "msg_ts", "msg_offset")
    ]
    earliest = F.min(struct("msg_ts", "msg_offset", *value_cols)).alias("earliest")
    earliest_per_key = messages.dropna(subset=key).groupBy(key).agg(earliest)
    # Spark can't run both stateful operators in one task. Wrapping the key in a struct forces a shuffle between them.
    return (
        earliest_per_key.withColumn("boxed", struct(key))
        .dropDuplicates(["boxed"])
        .select(key, "earliest.*")
    )


def upsert_sums(
    table: VersionedTable,
    deltas: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    post_process: Callable[[DataFrame], DataFrame] = lambda sums: sums,
    labels: Sequence[str] = (),
) -> None:
    """Idempotently upsert a batch's ``deltas``, one row per key, into a table.

    ``labels`` columns are overwritten, and all other non-key columns are added to the stored values. Only the
    partitions affected by the batch are read and rewritten, so ``keys`` must include the partition column.
    ``post_process`` may filter the merged rows or derive additional columns.
    """
    if table.has_batch(batch_id):
        return
    # Wrap in a struct because collect_set would drop a null partition value.
    partition_struct = struct(col(table.partition_by).cast("string"))
    deltas, metrics = materialize_measured(
        deltas, partitions=collect_set(partition_struct)
    )
    partitions = [value for (value,) in metrics["partitions"]]

    existing_rows = table.read(partitions).select(
        *deltas.columns, lit(False).alias("_is_new")
    )
    merge_exprs = (
        (max_by(name, "_is_new") if name in labels else sum_or_zero(name)).alias(name)
        for name in deltas.columns
        if name not in keys
    )
    sums = (
        existing_rows.unionByName(deltas.withColumn("_is_new", lit(True)))
        .groupBy(*keys)
        .agg(*merge_exprs)
    )
    table.replace(post_process(sums), partitions, batch_id=batch_id)
