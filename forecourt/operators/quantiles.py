"""Exact order statistics for groups too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.operators.ordered import with_running_aggregates, total
from forecourt.sources.scratch import materialize


def compute_value_ranks(df: DataFrame, group_by: str, value_col: str) -> DataFrame:
    """Rank the distinct non-null values in each group.

    Returns each value's count (``rows``), the count of rows with smaller values (``below``) and the group size
    (``group_rows``). The size is unioned in as an extra row that sorts first, avoiding a join on a possibly hot key.
    """
    histogram = materialize(
        df.dropna(subset=value_col)
        .groupBy(group_by, value_col)
        .agg(count("*").alias("rows"))
    )
    group_sizes = histogram.groupBy(group_by).agg(F.sum("rows").alias("size"))
    with_sizes = histogram.unionByName(group_sizes, allowMissingColumns=True)
    ranked = with_running_aggregates(
        with_sizes,
        [group_by],
        [value_col],
        up_to=total("rows"),
        group_rows=total("size"),
    )
    return ranked.dropna(subset=value_col).select(
        group_by,
        value_col,
        "rows",
        (col("up_to") - col("rows")).alias("below"),
        "group_rows",
    )


def compute_exact_medians(df: DataFrame, group_by: str, value_col: str) -> DataFrame:
    """Return each group's ``median`` and ``group_rows``, averaging the two middle values for an even count.

    Spark's built-in ``median`` is avoided because it buffers all of a group's distinct values in one task's memory.
    """
    rows_below = col("below")
    group_size = col("group_rows")
    is_middle_value = (2 * rows_below <= group_size) & (
        2 * (rows_below + col("rows")) >= group_size
    )
    middle_values = compute_value_ranks(df, group_by, value_col).filter(is_middle_value)
    return middle_values.groupBy(group_by, "group_rows").agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
