"""Readers for uploaded CSV files, returning one row per line with ``UPLOAD_LINE_SCHEMA``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from forecourt.operators.ordered import running_row_number, with_running_aggregates
from forecourt.schemas import UPLOAD_LINE_SCHEMA
from forecourt.sources.exports import read_export
from forecourt.sources.scratch import materialize


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all uploads stored in a data directory."""
    return read_export(spark, data_dir, "csv_lines", UPLOAD_LINE_SCHEMA)


def read_upload_folder(spark: SparkSession, folder: str, load_id: int = 1) -> DataFrame:
    """Read the lines of the ``*.csv`` files in ``folder`` as a single upload.

    Large files are split into blocks and read in parallel, so lines are numbered by block offset
    and then by position within the block.
    """
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
        col("value").alias("line_text"),
    )
    numbered_lines = with_running_aggregates(
        materialize(lines),
        ["file_name"],
        ["file_block_start", "in_block"],
        line_no=running_row_number(),
    )
    return numbered_lines.withColumn("load_id", lit(load_id)).to(UPLOAD_LINE_SCHEMA)
