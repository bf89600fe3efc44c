"""Running NumPy steps inside Spark tasks, and storing what lies between the steps."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import find_run_boundaries
from forecourt.session import is_local, over_all_cores, session_settings
from forecourt.sources.scratch import materialize, materialize_measured

Batches = Iterator[pa.RecordBatch]
# Rows as equally long arrays, by column name.
Columns = dict[str, np.ndarray]

_OUTPUT_BATCH_ROWS = 10_000
_STEP_SETTINGS = {
    # Once a step's result is on shared storage, nothing will read its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize_and_cleanup(rows: DataFrame) -> DataFrame:
    """``materialize``, and free the executors' disks of the shuffles that led up to the result."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, and also return aggregates that are taken during the same pass."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize_measured(rows, **measures)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Keep all cores busy on a small corpus. A large one isn't shuffled."""
    return over_all_cores(docs, "doc_id")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a loop over an array."""
    return transform(array(value), body)[0]


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a costly struct as columns. Later filters on them don't compute it a second time."""
    fields = inline(array(record))
    return rows.drop(*rows.select(fields).columns).select("*", fields)


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that drops rows or rewrites ``text``, and shield all other columns from what it adds."""
    others = struct("*").withField("text", lit("")).alias("others")
    done = step(docs.select("doc_id", "text", others))
    return done.select(
        col("others").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``. Only ``source`` goes to Python, where ``compute`` sees a task's batches of it.

    ``compute`` yields lists of columns, with one row in all for each row that it got.
    """
    _add_library_to_worker_path(rows.sparkSession)
    result = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result)

    def records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.record_batch(list(columns), arrow_schema).to_struct_array()

    return with_struct_fields(rows, arrow_udf(records, result)(source))


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a step that yields plain lists of columns, in the order of ``schema``."""
    _add_library_to_worker_path(rows.sparkSession)
    result = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result)

    def records(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), arrow_schema) for columns in step(batches)
        )

    records.__name__ = step.__name__
    return rows.mapInArrow(records, result)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    solve: Callable[[Columns], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``solve`` to each group, which the caller has bounded in size. Number columns must be free of nulls.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def step(batches: Batches) -> Iterator[list[np.ndarray]]:
        waiting, size = [], 0
        for group in iter_groups(batches, keys):
            waiting.append(solve(group))
            size += 1 + len(waiting[-1][0])
            if size >= _OUTPUT_BATCH_ROWS:
                yield [np.concatenate(parts) for parts in zip(*waiting)]
                waiting, size = [], 0
        if waiting:
            yield [np.concatenate(parts) for parts in zip(*waiting)]

    step.__name__ = solve.__name__
    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), step, schema
    )


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[Columns]:
    """The runs of rows with equal ``keys``, which may reach across batches."""

    def parts() -> Iterator[tuple[tuple, Columns]]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            for start, end in pairwise(
                find_run_boundaries(*(columns[key] for key in keys)).tolist()
            ):
                part = {name: column[start:end] for name, column in columns.items()}
                yield tuple(part[key][0] for key in keys), part

    for _, same_group in groupby(parts(), itemgetter(0)):
        pieces = defaultdict(list)
        for _, part in same_group:
            for name, column in part.items():
                pieces[name].append(column)
        yield {name: np.concatenate(column) for name, column in pieces.items()}


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Let local workers import this library from where it was loaded. A cluster must have it installed."""
    if is_local(spark):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )
