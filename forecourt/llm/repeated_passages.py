"""Cross-document substring deduplication using a depth-limited radix sort of all suffixes.

A suffix array would sort the suffixes completely. To find duplicates of ``length`` bytes, sorting by the first
``length`` bytes is enough: suffixes that are still equal at that depth are exactly the duplicate windows.

The sort starts with the most significant digit. The first passes are shuffles that partition the suffixes by their
leading digit (see ``snippets``) until each bucket fits in one task. The remaining passes over the window bytes run in
memory (see ``suffix_sort``). Hashes are only used for bucketing; equality is determined by comparing bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    zip_with,
)

from forecourt.llm.arrays import get_bytes_and_offsets, concat_ranges
from forecourt.llm.snippets import ANCHOR_BYTES, REPEATED, Snippets, WindowConfig
from forecourt.llm.tasks import (
    Batches,
    Columns,
    let,
    map_batches,
    map_groups,
    repartition_if_small,
    materialize_and_cleanup,
)
from forecourt.operators.keyed import join_dimension
from forecourt.operators.ordered import running_row_number, with_running_aggregates
from forecourt.session import get_shuffle_partitions

_KEYS_PER_BUCKET = 2**24
_SAMPLES_PER_BUCKET = 128


@dataclass(frozen=True)
class SortBudget:
    """Resource limits for the sort. They affect cost and memory usage, never the result."""

    bucket_windows: int = 2**20
    """Number of suffixes a task sorts at once. Each needs about 60 bytes of memory."""
    fan_out: int = 512
    """Maximum fan-out per shuffle. More buckets require additional shuffles, which keeps payloads large."""
    scans: int = 3
    """Maximum number of corpus scans. Each handles a subset of the buckets to bound executor disk usage."""


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, budget: SortBudget = SortBudget()
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs in a document with a smaller id.

    Adds ``spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and ``kept``, the remaining UTF-8
    bytes. ``kept`` is binary because a span can end inside a character. Duplicates are detected on the original input,
    never cross document boundaries, and are ignored within a single document. Null text is treated as empty. Rows with
    the same id and text get the same result. Different texts with the same id are treated as separate documents,
    ordered by SHA-256; null ids sort first.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"passages must be at least {ANCHOR_BYTES} bytes long")
    numbered = _assign_document_numbers(docs)
    content = coalesce("doc.text", lit("")).cast("binary")
    texts = repartition_if_small(
        numbered.select(col("document").alias("doc_id"), content.alias("content"))
    )

    def merge_spans(marked_runs: Columns) -> list[np.ndarray]:
        return _merge_repeated_spans(marked_runs, length)

    spans = map_groups(
        _mark_repeated_windows(texts, length, budget),
        ["document"],
        merge_spans,
        "document long, start int, end int",
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    with_spans = numbered.join(
        materialize_and_cleanup(
            spans.groupBy("document").agg(sorted_spans.alias("spans"))
        ),
        "document",
        "left",
    )
    spans_or_empty = coalesce("spans", array())
    result = (
        col("doc")
        .withField("spans", spans_or_empty)
        .withField("kept", _remove_spans(content, col("spans")))
    )
    return with_spans.select(result.alias("doc")).select("doc.*")


def _assign_document_numbers(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add a ``document`` number: its id, unless any id is null or duplicated."""
    nested = docs.select(struct("*").alias("doc"))
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return nested.withColumn("document", col("doc.doc_id").cast("long"))
    nested = nested.withColumn(
        "identity", struct("doc.doc_id", sha2("doc.text", 256).alias("digest"))
    )
    doc_numbers = materialize_and_cleanup(
        with_running_aggregates(
            materialize_and_cleanup(nested.select("identity").distinct()),
            [],
            ["identity"],
            document=running_row_number(),
        )
    )
    return materialize_and_cleanup(
        join_dimension(nested, doc_numbers, "identity").drop("identity")
    )


def _mark_repeated_windows(
    texts: DataFrame, length: int, budget: SortBudget
) -> DataFrame:
    """Return the runs of windows that are duplicates or inherit the status of another run in the same document."""
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    corpus_bytes, hot_anchors = _estimate_size_and_hot_anchors(texts, length, budget)
    num_scans = min(
        budget.scans,
        math.ceil(max(corpus_bytes, 1) / (num_partitions * budget.bucket_windows)),
    )
    buckets_per_scan = num_partitions * math.ceil(
        max(corpus_bytes, 1) / (num_scans * num_partitions * budget.bucket_windows)
    )
    keys_per_scan = buckets_per_scan * _KEYS_PER_BUCKET
    config = WindowConfig(length, num_scans * keys_per_scan)
    # A hot anchor accounts for at least a quarter of a bucket's windows, so there are at most four per bucket.
    hot_keys = texts.sparkSession.sparkContext.broadcast(config.keys_of(hot_anchors))
    bucket_widths = [_KEYS_PER_BUCKET]
    while bucket_widths[0] * budget.fan_out < keys_per_scan:
        bucket_widths.insert(0, bucket_widths[0] * budget.fan_out)
    block_bytes = 4 * budget.bucket_windows

    def run_first_pass(key_range: range) -> DataFrame:
        def extract_snippets(batches: Batches) -> Iterator[list]:
            for batch in batches:
                (data, doc_offsets), doc_ids = (
                    get_bytes_and_offsets(batch["content"]),
                    batch["doc_id"].to_numpy(),
                )
                starts = range(len(data) - length + 1)
                for block_start in starts[::block_bytes]:
                    snippets = Snippets.cut(
                        config,
                        data,
                        doc_offsets,
                        doc_ids,
                        starts[block_start : block_start + block_bytes],
                        key_range,
                    )
                    yield from _iter_bucket_payloads(
                        snippets.collapse().scatter(hot_keys.value, key_range),
                        bucket_widths[0],
                    )

        return map_batches(texts, extract_snippets, "bucket long, parcel binary")

    def run_next_pass(payloads: DataFrame, bucket_width: int) -> DataFrame:
        def split_buckets(batches: Batches) -> Iterator[list]:
            for chunk in _batch_by_bucket(batches, block_bytes):
                yield from _iter_bucket_payloads(
                    Snippets.unpack(config, chunk).collapse(), bucket_width
                )

        # This pass doesn't need a whole bucket in one task, so salt the few wide buckets to keep all tasks busy.
        num_salts = math.ceil(
            num_partitions * bucket_width * budget.fan_out / keys_per_scan
        )
        salted_key = col("bucket") * num_salts + spark_partition_id() % num_salts
        return map_batches(
            _repartition_buckets(payloads, salted_key, num_partitions),
            split_buckets,
            "bucket long, parcel binary",
        )

    def sort_buckets(batches: Batches) -> Iterator[list]:
        return (
            Snippets.unpack(config, bucket).collapse().decide()
            for bucket in _batch_by_bucket(batches, math.inf)
        )

    def run_scan(scan_index: int) -> DataFrame:
        payloads = reduce(
            run_next_pass,
            bucket_widths[1:],
            run_first_pass(
                range(scan_index * keys_per_scan, (scan_index + 1) * keys_per_scan)
            ),
        )
        complete_buckets = _repartition_buckets(payloads, col("bucket"), num_partitions)
        return materialize_and_cleanup(
            map_batches(
                complete_buckets,
                sort_buckets,
                "document long, start int, count int, fate int",
            )
        )

    return reduce(DataFrame.union, map(run_scan, range(num_scans)))


def _estimate_size_and_hot_anchors(
    texts: DataFrame, length: int, budget: SortBudget
) -> tuple[int, np.ndarray]:
    """Return the corpus size in bytes and the anchors that would skew a bucket, sampling evenly spaced windows."""
    stride = max(1, budget.bucket_windows // _SAMPLES_PER_BUCKET) | 1
    config = WindowConfig(length, keys=1)

    def sample_anchors(batches: Batches) -> Iterator[list]:
        for batch in batches:
            data, _ = get_bytes_and_offsets(batch["content"])
            yield [[None], [len(data)]]
            if len(data) >= length:
                starts = np.arange(0, len(data) - length + 1, stride)
                sampled = config.anchors(
                    data[concat_ranges(starts, np.full(len(starts), length))]
                )[::length]
                anchors, counts = np.unique(sampled, return_counts=True)
                yield [anchors.view(np.int64), counts * len(data) // len(starts)]

    sample = map_batches(
        texts.select("content"), sample_anchors, "anchor long, windows long"
    )
    counts = sample.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    stats = counts.filter(
        isnull("anchor") | (4 * col("windows") >= budget.bucket_windows)
    ).toArrow()
    corpus_bytes = stats.filter(stats["anchor"].is_null())["windows"].to_numpy().sum()
    return int(corpus_bytes), stats["anchor"].drop_null().to_numpy().view(np.uint64)


def _iter_bucket_payloads(snippets: Snippets, keys_per_bucket: int) -> Iterator[list]:
    if payloads := list(snippets.deal(keys_per_bucket)):
        yield list(zip(*payloads))


def _repartition_buckets(
    payloads: DataFrame, partition_key: Column, num_partitions: int
) -> DataFrame:
    """Assign buckets to partitions round-robin. Buckets are equally sized, so this balances better than hashing."""
    return payloads.repartitionById(
        num_partitions, (partition_key % num_partitions).cast("int")
    ).sortWithinPartitions("bucket")


def _batch_by_bucket(batches: Batches, max_bytes: float) -> Iterator[list[bytes]]:
    """Yield each bucket's payloads in chunks that exceed ``max_bytes`` by at most one payload."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"].to_pylist())
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        chunk, chunk_bytes = [], 0
        for _, payload in bucket_rows:
            if chunk_bytes > max_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append(payload)
            chunk_bytes += len(payload)
        yield chunk


def _merge_repeated_spans(marked_runs: Columns, length: int) -> list[np.ndarray]:
    """Merge one document's duplicate windows into maximal byte spans."""
    starts = marked_runs["start"]
    counts = marked_runs["count"]
    statuses = marked_runs["fate"]
    is_duplicate = np.zeros((starts + counts).max(), bool)
    is_resolved = statuses == REPEATED
    is_duplicate[concat_ranges(starts[is_resolved], counts[is_resolved])] = True
    if not is_resolved.all():
        copies = concat_ranges(starts[~is_resolved], counts[~is_resolved])
        originals = concat_ranges(statuses[~is_resolved], counts[~is_resolved])
        while len(
            new_duplicates := copies[is_duplicate[originals] & ~is_duplicate[copies]]
        ):
            is_duplicate[new_duplicates] = True

    duplicates = np.flatnonzero(is_duplicate)
    is_span_start = np.diff(duplicates, prepend=-length - 1) > length
    return [
        np.full(is_span_start.sum(), marked_runs["document"][0]),
        duplicates[is_span_start],
        duplicates[np.roll(is_span_start, -1)] + length,
    ]


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside ``spans``, or all of them if ``spans`` is null."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(content)))

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return when(spans.isNull(), content).otherwise(
        array_join(let(content, extract_gaps), "").cast("binary")
    )
