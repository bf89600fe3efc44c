"""Exact deduplication with counting quotient filters.

Each input partition counts its text fingerprints in one filter per fingerprint range. The filters for each range
are then merged in a separate task. A text whose fingerprint occurs once is guaranteed to be unique; only the
remaining candidates are compared byte by byte.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import find_run_boundaries
from forecourt.llm.quotient_filter import QuotientFilter
from forecourt.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    repartition_if_small,
    materialize_and_cleanup,
    apply_preserving_columns,
)
from forecourt.operators.keyed import find_hot_keys_from_counts, salted_join
from forecourt.session import get_shuffle_partitions

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_FINGERPRINTS_PER_RANGE = 500_000


def find_exact_copies(docs: DataFrame, fingerprint_bits: int = 32) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select one row to keep per group.

    Adds ``keep_id`` (the selected row's id), ``group_size``, ``kept`` and ``text_sha256`` (the hash of the text without
    whitespace). The row with the most characters in its original text is selected, with ties broken by smallest id,
    nulls last. If rows still tie, exactly one is marked ``kept``. Null text is treated as empty.

    ``fingerprint_bits`` is the number of bits a filter stores per text, excluding the range. Fewer bits cause more
    false positives, and so more unnecessary comparisons, but do not change the result.
    """
    num_docs = docs.count()
    num_ranges = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(num_docs / _FINGERPRINTS_PER_RANGE),
    )
    # The generator prevents Spark from re-evaluating the whitespace removal for each reference to its result.
    normalized = repartition_if_small(docs).select(
        struct("*").alias("doc"),
        explode(array(_normalize_whitespace("text"))).alias("compact"),
    )
    fingerprinted = normalized.select(
        "doc",
        col("doc.doc_id").cast("long").alias("doc_id"),
        pmod(xxhash64("compact"), lit(num_ranges << fingerprint_bits)).alias(
            "fingerprint"
        ),
        sha2("compact", 256).alias("text_sha256"),
    )
    duplicate_counts = materialize_and_cleanup(
        _find_duplicate_fingerprints(
            fingerprinted.select("fingerprint"), fingerprint_bits
        )
    )
    hot_keys = find_hot_keys_from_counts(
        duplicate_counts, ["fingerprint"], "rows", num_docs
    )

    def join_duplicate_fingerprints(how: str) -> DataFrame:
        return salted_join(
            fingerprinted,
            duplicate_counts.select("fingerprint"),
            ["fingerprint"],
            hot_keys,
            how,
        )

    unique_docs = join_duplicate_fingerprints("left_anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    candidates = materialize_and_cleanup(
        join_duplicate_fingerprints("left_semi").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    annotated = col("doc")
    for name in ("keep_id", "group_size", "kept", "text_sha256"):
        annotated = annotated.withField(name, col(name))
    return (
        unique_docs.select(annotated.alias("doc"))
        .union(_verify_candidates(candidates).select(annotated))
        .select("doc.*")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_copies`` marks as ``kept``, with their original columns."""
    return apply_preserving_columns(
        docs, lambda df: find_exact_copies(df).filter("kept")
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each duplicate ``fingerprint`` with its count in ``rows``. Tasks pre-aggregate before the shuffle."""

    def build_filters(batches: Batches) -> Iterator[list]:
        sorted_hashes = np.sort(
            np.concatenate(
                [np.empty(0, np.int64), *(batch[0].to_numpy() for batch in batches)]
            )
        )
        range_ids, low_bits = np.divmod(sorted_hashes, 1 << bits)
        boundaries = find_run_boundaries(range_ids)
        filters = [
            QuotientFilter.of(low_bits[start:end], bits).to_bytes()
            for start, end in pairwise(boundaries)
        ]
        yield [range_ids[boundaries[:-1]], filters]

    def merge_filters(group: Columns) -> list[np.ndarray]:
        low_bits, counts = QuotientFilter.merged(
            map(QuotientFilter.from_bytes, group["filter"]), bits
        ).entries()
        return [(group["range"][0] << bits) | low_bits[counts > 1], counts[counts > 1]]

    filters = map_batches(fingerprints, build_filters, "range long, filter binary")
    return map_groups(filters, ["range"], merge_filters, "fingerprint long, rows long")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact normalized text, using partial aggregation and salting the join for large groups."""
    candidates = candidates.withColumn(
        "compact", explode(array(_normalize_whitespace("doc.text")))
    )
    sort_key = struct(
        (-coalesce(length("doc.text"), lit(0))).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        "row",
    )
    groups = materialize_and_cleanup(
        candidates.groupBy("compact").agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
    )
    hot_keys = find_hot_keys_from_counts(
        groups, ["compact"], "group_size", candidates.count()
    )
    return salted_join(candidates, groups, ["compact"], hot_keys).withColumns(
        {"keep_id": col("best.doc_id"), "kept": col("row") == col("best.row")}
    )


def _normalize_whitespace(text_col: str) -> Column:
    normalized = coalesce(text_col, lit(""))
    for char in _WHITE_SPACE:
        normalized = replace(normalized, lit(char))
    return normalized
