"""Scratch folders on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.session import is_local
from forecourt.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make an empty folder under ``spark.checkpoint.dir``.

    It lasts until the application ends or, inside ``scratch_scope``, until that block does.
    """
    folder = ManagedFolder(spark, _get_scratch_root(spark), f"forecourt-{label}")
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Long-running jobs need this to avoid leaking storage."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, so they are computed only once.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
