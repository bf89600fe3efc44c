"""Skew-tolerant joins and aggregations that keep a hot key from bottlenecking a single task."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from forecourt.session import estimate_size_bytes, get_shuffle_partitions
from forecourt.sources.scratch import materialize_measured

# Maps a key's hash to the number of salts to distribute its rows over.
HotKeys = Mapping[int, int]

_KEY_SAMPLE = 0.01
_MIN_SAMPLE_COUNT = 5
_SALTS_PER_TASK = 16
_FREQUENT_KEYS_PER_TASK = 16
_ID_BUCKETS = 4096
_MAX_PUSHDOWN_RANGES = 32
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 1_000_000


def latest(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group according to ``order_by``, with nulls sorting first.

    Uses an aggregate instead of a window, so each task shuffles only its own latest row per group.
    """
    non_key_columns = struct(*(name for name in rows.columns if name not in group_by))
    latest_rows = rows.groupBy(*group_by).agg(
        max_by(non_key_columns, struct(*order_by)).alias("_row")
    )
    return latest_rows.select(*group_by, "_row.*").select(*rows.columns)


def top_k_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark also applies a constant rank limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k)


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate the partitions needed to sort or hash the given stored tables with little memory per task.

    Spark sizes partitions by compressed bytes. A row of ids takes five bytes compressed, but 20x that in memory.
    """
    row_count = sum(table.count() for table in tables)
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, row_count // _MIN_ROWS_PER_TASK),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def count_by_key(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Count the ``rows`` per value of a high-cardinality key, using a fixed number of ``tasks``.

    Only hot keys are pre-aggregated before the shuffle. The rest would need a hash table as large as the input split.
    """
    keys_df = rows.select(key)
    is_hot = xxhash64(key).isin(list(find_hot_keys(sample_for_skew(keys_df), [key])))
    hot_counts = keys_df.filter(is_hot).groupBy(key).agg(F.count("*").alias("rows"))
    partial_counts = hot_counts.unionByName(
        keys_df.filter(~is_hot).withColumn("rows", lit(1))
    )
    return (
        partial_counts.repartition(tasks, key)
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"))
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a dimension to facts that must keep their grain; ``how`` is ``inner`` or any left join type.

    Dimensions grow with the shop. If either side is known to be under the session's broadcast threshold,
    Spark chooses the join strategy; otherwise ``salted_join`` is used. Detecting hot keys evaluates ``facts``
    again; if that is expensive, pass ``keys_like``, a cheaper table with the same keys. If the result will be
    aggregated anyway, prefer pre-aggregating before a regular join. The salted join gets at least ``tasks`` tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    keys_like = facts if keys_like is None else keys_like
    if _can_broadcast(keys_like) or _can_broadcast(dimension):
        return facts.join(dimension, join_keys, how)
    return salted_join(
        facts,
        dimension,
        join_keys,
        find_hot_keys(sample_for_skew(keys_like), join_keys),
        how,
        tasks=tasks,
    )


def with_group_aggregates(
    facts: DataFrame,
    group_by: str,
    aggregates: Mapping[str, Column],
    dimension: DataFrame | None = None,
    how: str = "inner",
    groups_like: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, then optionally join a ``dimension`` on the same key, in a single shuffle.

    Null keys form a regular group. Hot keys are salted, and their ``aggregates`` are computed separately. That
    evaluates ``facts`` twice more; if that is expensive, pass ``groups_like``, a cheaper table with the same rows.
    """
    groups_like = facts if groups_like is None else groups_like
    hot_keys = find_hot_keys(sample_for_skew(groups_like), [group_by])
    key_hash = xxhash64(group_by)
    partition_keys = [group_by, "_salt"] if hot_keys else [group_by]

    def salt_if_skewed(rows: DataFrame, is_skewed_side: bool) -> DataFrame:
        return (
            _with_salt(
                rows, key_hash, _salt_count(key_hash, hot_keys), lit(is_skewed_side)
            )
            if hot_keys
            else rows
        )

    # Repartition explicitly; the window's own shuffle would also include the aggregates' computed arguments.
    df = salt_if_skewed(facts, True).repartition(*partition_keys)
    df = df.withColumns(
        {
            name: agg.over(Window.partitionBy(*partition_keys))
            for name, agg in aggregates.items()
        }
    )
    if dimension is not None:
        df = df.join(salt_if_skewed(dimension, False), partition_keys, how)
    if not hot_keys:
        return df

    agg_struct = struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
        "_whole"
    )
    hot_groups = (
        groups_like.filter(key_hash.isin(list(hot_keys)))
        .groupBy(col(group_by).alias("_hot"))
        .agg(agg_struct)
    )
    df = df.join(broadcast(hot_groups), col(group_by).eqNullSafe(col("_hot")), "left")
    hot_aggs = col("_whole")
    final_aggs = {
        name: when(hot_aggs.isNull(), col(name)).otherwise(hot_aggs[name])
        for name in aggregates
    }
    return df.withColumns(final_aggs).drop("_salt", *hot_groups.columns)


def filter_by_ids(rows: DataFrame, id_col: str, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose ``id_col`` value appears in the same column of ``lookup_df``.

    Unless ``rows`` is small, a few range predicates covering the ids are pushed down to its scan. The ranges are
    split at the widest gaps, so one old id among new ones costs one extra file or index probe, not a full scan.
    """
    ids = lookup_df.select(id_col).dropna().distinct()
    if _can_broadcast(rows):
        return rows.join(ids, id_col, "left_semi")
    ids, bounds = materialize_measured(ids, lowest=F.min(id_col), highest=F.max(id_col))
    if bounds["lowest"] is None:
        return rows.limit(0)
    shift = ((bounds["highest"] - bounds["lowest"]) // _ID_BUCKETS).bit_length()
    buckets = sorted(
        ids.groupBy(shiftright(id_col, shift))
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    split_points = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][2] - buckets[i][1]
    )[: _MAX_PUSHDOWN_RANGES - 1]
    ranges = pairwise([0, *sorted(split_points), len(buckets)])
    predicate = " OR ".join(
        f"{id_col} BETWEEN {buckets[start][1]}L AND {buckets[end - 1][2]}L"
        for start, end in ranges
    )
    return join_dimension(rows.filter(predicate), ids, id_col, "left_semi")


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for ``find_hot_keys``. The sample affects only how work is distributed, never the result."""
    return rows.sample(_KEY_SAMPLE, seed=0)


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that fill at least half an average partition of the sample, and assign salts in proportion to size.

    This yields at most two hot keys per partition, and only a few salts per partition across all of them.
    """
    num_partitions = get_shuffle_partitions(sample.sparkSession)
    counts = (
        sample.select(xxhash64(*keys).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("rows"))
    )
    top_counts = dict(
        counts.filter(col("rows") >= _MIN_SAMPLE_COUNT)
        .orderBy(desc("rows"))
        .take(2 * num_partitions + 1)
    )
    partition_size = top_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(_SALTS_PER_TASK * count / partition_size)
        for key, count in top_counts.items()
        if 2 * count >= partition_size
    }


def find_frequent_keys(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Like ``find_hot_keys``, but for steps with fan-out, where a few hundred rows per key can cause skew."""
    num_partitions = get_shuffle_partitions(sample.sparkSession)
    counts = (
        sample.dropna(subset=list(keys))
        .groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") >= _MIN_SAMPLE_COUNT)
    )
    top_counts = counts.orderBy(desc("count")).take(
        _FREQUENT_KEYS_PER_TASK * num_partitions
    )
    return {
        key: min(count, _SALTS_PER_TASK * num_partitions) for key, count in top_counts
    }


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], rows: str, total: int
) -> HotKeys:
    """Find hot keys from one count per key; ``rows`` names the count column and ``total`` is the overall row count."""
    partition_size = max(
        total / get_shuffle_partitions(counts.sparkSession), 2 * _MIN_SAMPLE_COUNT
    )
    hot_counts = (
        counts.filter(2 * col(rows) >= partition_size)
        .select(xxhash64(*keys), rows)
        .collect()
    )
    return {
        key: math.ceil(_SALTS_PER_TASK * count / partition_size)
        for key, count in hot_counts
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: HotKeys,
    how: str = "inner",
    right_hot_keys: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join tables or streams, salting the given hot keys to distribute their rows over many tasks.

    A hot key's rows are split across salts on the skewed side and replicated on the other side. The salt is
    a hash of the row's bigint columns, which should include its id; unlike a random salt, it is deterministic
    across task retries. Only inner joins support ``right_hot_keys``. If the join has a high fan-out, set
    ``tasks``; Spark would otherwise choose the partition count from the input size.
    """
    hot_keys = {**(right_hot_keys or {}), **left_hot_keys}
    if hot_keys:
        key_hash = xxhash64(*keys)
        num_salts = _salt_count(key_hash, hot_keys)
        is_left_skewed = key_hash.isin(list(left_hot_keys))
        left, right = _with_salt(left, key_hash, num_salts, is_left_skewed), _with_salt(
            right, key_hash, num_salts, ~is_left_skewed
        )
        keys = [*keys, "_salt"]
    if tasks:
        left, right = (side.repartition(tasks, *keys) for side in (left, right))
    return left.join(right, list(keys), how).drop("_salt")


def _with_salt(
    rows: DataFrame, key: Column, num_salts: Column, is_skewed_side: Column
) -> DataFrame:
    """Add ``_salt``. Rows on the skewed side get one salt; other rows are replicated for each of their key's salts."""
    row_salt = pmod(
        F.hash(key, *(name for name, dtype in rows.dtypes if dtype == "bigint")),
        num_salts,
    )
    all_salts = sequence(lit(0), num_salts - 1)
    return rows.withColumn(
        "_salt",
        explode_outer(when(is_skewed_side, array(row_salt)).otherwise(all_salts)),
    )


def _salt_count(key: Column, hot_keys: HotKeys) -> Column:
    """Return a key's salt count (1 if not hot), rounded up to a power of two so that a few set lookups suffice."""
    tiers = defaultdict(list)
    for hot_key, num_salts in hot_keys.items():
        tiers[1 << (num_salts - 1).bit_length()].append(hot_key)
    return coalesce(
        *(
            when(key.isin(tier_keys), num_salts)
            for num_salts, tier_keys in tiers.items()
        ),
        lit(1),
    )


def _can_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold
