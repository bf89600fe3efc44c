"""Running aggregates over groups of any size.

A window processes each group in a single task, which fails when the data is skewed towards one buyer or
product, or when the group is the whole table. ``with_running_aggregates`` detects such groups in a sample,
range-partitions them into slices of roughly equal size, and applies the window within each slice. One summary
row per slice then carries the aggregates across slice boundaries.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    explode_outer,
    expr,
    from_json,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    named_struct,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from forecourt.session import get_shuffle_partitions

_MIN_ROWS_TO_SLICE = 20_000
_ROWS_PER_SLICE = 10_000_000
_SLICES_PER_TASK = 8
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, decomposed so that it can be computed slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the running value within a single slice."""
    summary: Column
    """The partial aggregate that a slice contributes to later slices."""
    accumulate: Callable[[str], Column]
    """Aggregates the summaries of preceding slices into a prefix aggregate."""
    combine: Callable[[Column, Column], Column]
    """Merges the ``within`` value with the prefix aggregate, which is null in a group's first slice."""


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return RunningAggregate(
        lambda window: row_number().over(window).cast("bigint"),
        count("*"),
        F.sum,
        _null_safe_add,
    )


def total(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_cumulative_window(window)),
        F.sum(value),
        F.sum,
        _null_safe_add,
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return the maximum value up to and including the current row."""
    return RunningAggregate(
        lambda window: F.max(value).over(_cumulative_window(window)),
        F.max(value),
        F.max,
        greatest,
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum value up to and including the current row."""
    return RunningAggregate(
        lambda window: F.min(value).over(_cumulative_window(window)),
        F.min(value),
        F.min,
        least,
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    summary = max_by(value, when(isnotnull(value), F.col("_place")))
    return RunningAggregate(
        lambda window: _last_ignore_nulls(value).over(_cumulative_window(window)),
        summary,
        _last_ignore_nulls,
        coalesce,
    )


def previous_value(value: Column | str) -> RunningAggregate:
    """Return the previous row's value (lag), or null for a group's first row."""
    value_struct = named_struct(lit("value"), value)
    return RunningAggregate(
        lambda window: lag(value_struct).over(window),
        max_by(value_struct, "_place"),
        _last_ignore_nulls,
        lambda within_slice, prefix: coalesce(within_slice, prefix)["value"],
    )


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    row_count: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per group, ascending by ``order_by``. An empty ``group_by`` means one global group.

    ``order_by`` must be unique within each group. ``rows`` is shuffled once but scanned several times, so
    materialize it first if it is expensive or may change between scans. Passing ``row_count`` saves one scan.
    """
    group_cols = [xxhash64(*group_by).alias("group")] if group_by else []
    sort_cols = [
        (F.col(col) if isinstance(col, str) else col).alias(f"order_{i}")
        for i, col in enumerate(order_by)
    ]
    keyed_df = rows.withColumn("_place", struct(*group_cols, *sort_cols))
    boundaries = _sample_slice_boundaries(
        keyed_df.select("_place"),
        rows.count() if row_count is None else row_count,
        grouped=bool(group_by),
    )
    if not boundaries:
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        return rows.withColumns(
            {
                name: agg.combine(agg.within(group_window), lit(None))
                for name, agg in aggregates.items()
            }
        )

    is_sliced = (
        expr(
            f"_place.group IN ({', '.join({str(boundary.group) for boundary in boundaries})})"
        )
        if group_by
        else lit(True)
    )
    prefix_aggs = _compute_prefix_aggregates(
        _with_slice_id(keyed_df.filter(is_sliced), boundaries), group_by, aggregates
    )
    # Spark's sort is fastest when the first sort key alone distinguishes most rows.
    slice_window = Window.partitionBy(
        xxhash64("_slice", *group_by), "_slice", *group_by
    ).orderBy(*order_by)
    with_slice_aggs = _with_slice_id(keyed_df, boundaries).withColumns(
        {
            f"_within_{name}": agg.within(slice_window)
            for name, agg in aggregates.items()
        }
    )

    # Safe to broadcast: only sliced groups have prefix rows, fewer than two for each of at most _MAX_SLICES boundaries.
    joined = with_slice_aggs.join(
        broadcast(prefix_aggs),
        struct("_slice", *group_by) == F.col("_carried_to"),
        "left",
    )
    return joined.select(
        *rows.columns,
        *(
            agg.combine(F.col(f"_within_{name}"), F.col(f"_carry_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def assign_ids(
    rows: DataFrame, order_by: Sequence[Column | str], **max_ids: int | None
) -> DataFrame:
    """Add sequential id columns ordered by ``order_by``, each starting at its given max id + 1 (None counts as 0)."""
    id_cols = {
        name: F.col("_number") + (max_id or 0) for name, max_id in max_ids.items()
    }
    return (
        with_running_aggregates(rows, [], order_by, _number=running_row_number())
        .withColumns(id_cols)
        .drop("_number")
    )


def _compute_prefix_aggregates(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice of a group, aggregate all preceding slices.

    The window sees one row per slice, at most ``_MAX_SLICES``, so Spark's warning about an unpartitioned
    window is harmless.
    """
    summaries = sliced_df.groupBy("_slice", *group_by).agg(
        *(agg.summary.alias(name) for name, agg in aggregates.items())
    )
    prefix_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        struct("_slice", *group_by).alias("_carried_to"),
        *(
            agg.accumulate(name).over(prefix_window).alias(f"_carry_{name}")
            for name, agg in aggregates.items()
        ),
    )


def _sample_slice_boundaries(
    sort_keys: DataFrame, row_count: int, grouped: bool
) -> list[Row]:
    """Return the sort keys, ascending and JSON-encoded, at which to split groups larger than one slice.

    The boundaries come from a sample of bounded size. The sample affects only load balancing, never the result.
    """
    if row_count == 0 or (grouped and row_count <= _MIN_ROWS_TO_SLICE):
        return []
    target_slices = max(
        get_shuffle_partitions(sort_keys.sparkSession) * _SLICES_PER_TASK,
        math.ceil(row_count / _ROWS_PER_SLICE),
    )
    num_slices = min(target_slices, _MAX_SLICES)
    sample = sort_keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    boundaries = (
        sample.agg(sort_array(collect_list("_place")).alias("sample"))
        .select(posexplode("sample"), ceil(size("sample") / num_slices).alias("step"))
        .filter(F.col("pos") % F.col("step") == 0)
        .select(
            to_json("col").alias("place"),
            (F.col("col.group") if grouped else lit(0)).alias("group"),
        )
        .collect()
    )
    boundaries_per_group = Counter(boundary.group for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundaries_per_group[boundary.group] > 1
    ]


def _with_slice_id(keyed_df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row's sort key (``_place``).

    Uses a binary search unrolled into one projection per step, because lambda expressions don't support codegen.
    The final generator prevents the optimizer from inlining the projections into each other.
    """
    boundaries_json = lit(f"[{','.join(boundary.place for boundary in boundaries)}]")
    df = keyed_df.withColumns(
        {
            "_cuts": from_json(
                boundaries_json, ArrayType(keyed_df.schema["_place"].dataType)
            ),
            "_slice": lit(0),
        }
    )
    for stride in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        df = df.withColumn(
            "_slice",
            expr(
                f"_slice + if(get(_cuts, _slice + {stride - 1}) <= _place, {stride}, 0)"
            ),
        )
    return df.drop("_cuts").withColumn("_slice", explode_outer(array("_slice")))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_ignore_nulls(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
