"""Helpers for reading corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver reads the file; its contents are broadcast to the executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
