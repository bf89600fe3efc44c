"""Near-duplicate detection on word shingles with SetSketch.

1. Sketch every text. Texts that match on a whole band of registers share an LSH bucket.
2. Within each bucket, run a likelihood test on the sketches to link texts that may meet the similarity threshold.
3. Re-read only the texts in the resulting candidate clusters and compare their full shingle sets.

Steps 2 and 3 emit spanning forests rather than all pairs, so a group of n duplicates costs O(n). An oversized bucket
of similar but non-duplicate texts skips the test and becomes a single cluster, which ``prefix_filter`` then splits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
)
from xxhash import xxh3_64_intdigest

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    find_run_boundaries,
    slice_by_bytes,
)
from forecourt.llm.group_links import (
    group_layout_aggregates,
    assign_component_groups,
    link_within_groups,
)
from forecourt.llm.prefix_filter import regroup_by_rare_elements
from forecourt.llm.set_sketch import REGISTER_DTYPE, JointEstimate, compute_sketch
from forecourt.llm.tasks import (
    Columns,
    repartition_if_small,
    materialize_and_cleanup,
    with_computed_columns,
)
from forecourt.operators.graphs import connected_components
from forecourt.operators.keyed import latest, join_dimension

_SLICE_BYTES = 4 * 2**20
_SKETCHES_PER_BLOCK = 1_000
_SHINGLES_PER_BLOCK = 500_000
_TEXTS_PER_BLOCK = 250


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. A text's shingle set holds its distinct
    sequences of ``words`` consecutive words; a shorter text forms a single shingle. Two texts are linked if the
    Jaccard similarity of their sets is at least ``percent`` percent. With the default bands, the probability that a
    pair shares no bucket is 1e-8 at exactly 85% similarity and 3e-6 at 80%.
    """

    percent: int = 80
    words: int = 5
    bands: int = 32
    registers_per_band: int = 5

    def shingles_of(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as 64-bit hashes."""
        words = self._words_of(text)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = hashes
        for offset in range(1, self.words):
            shingles = shingles[:-1] * GOLDEN_GAMMA + hashes[offset:]
        shingles = np.sort(shingles)
        return shingles[find_run_boundaries(shingles)[:-1]]

    def sketch_of(self, text: bytes) -> tuple[int, bytes]:
        """Return the text's distinct shingle count and its serialized sketch registers."""
        shingles = self.shingles_of(text)
        return (
            len(shingles),
            compute_sketch(shingles, self.bands * self.registers_per_band).tobytes(),
        )

    def by_sketches(self, members: Columns) -> Callable[[int], np.ndarray]:
        """Return a function mapping a member index to a mask of members whose sketches may meet the threshold."""
        sizes = members["size"]
        registers = np.frombuffer(b"".join(members["content"]), REGISTER_DTYPE).reshape(
            len(sizes), -1
        )
        return lambda i: JointEstimate(
            registers[i], sizes[i], registers, sizes
        ).may_reach(self.percent / 100)

    def by_full_sets(self, members: Columns) -> Callable[[int], np.ndarray]:
        """Return a function mapping a member index to a mask of its near-duplicates.

        Words and shingles are dictionary-encoded rather than hashed, so the Jaccard similarity is exact.
        """
        texts = [self._words_of(text) for text in members["content"]]
        lengths = np.array([len(words) for words in texts])
        word_ids = (
            pa.array(chain.from_iterable(texts), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        shingle_counts = lengths - self.words + 1
        windows = sliding_window_view(word_ids, self.words)[
            concat_ranges(np.cumsum(lengths) - lengths, shingle_counts)
        ]
        shingles = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
        )
        shingles = shingles.dictionary_encode()

        packed_pairs = np.sort(
            np.repeat(np.arange(len(texts)) << 32, shingle_counts)
            | shingles.indices.to_numpy()
        )
        text_indices, shingle_ids = np.divmod(
            packed_pairs[find_run_boundaries(packed_pairs)[:-1]], 1 << 32
        )
        offsets = find_run_boundaries(text_indices)
        n_distinct = len(shingles.dictionary)
        sizes = np.diff(offsets)

        def find_similar(i: int) -> np.ndarray:
            in_set = np.zeros(n_distinct, bool)
            in_set[shingle_ids[offsets[i] : offsets[i + 1]]] = True
            intersection_sizes = np.add.reduceat(
                in_set[shingle_ids], offsets[:-1], dtype=np.int64
            )
            return 100 * intersection_sizes >= self.percent * (
                sizes + sizes[i] - intersection_sizes
            )

        return find_similar

    def _words_of(self, text: bytes) -> list[bytes]:
        """Tokenize the text. If it has any words, pad them with empty tokens to at least the shingle length."""
        words = text.lower().split()
        if words:
            words += [b""] * (self.words - len(words))
        return words


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and that document is the one kept.
    Texts that are null or have no words are never linked. Rows that share an id count as one document with several
    texts and get the same component. Rows with a null id are never linked, have a null component, and are kept.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("content"),
    )
    sketches = materialize_and_cleanup(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    if valid_sketches.groupBy("doc_id").count().filter("count > 1").isEmpty():
        components = connected_components(
            _find_links(valid_sketches, texts, similarity)
        )
    else:
        components = connected_components(
            _find_links_with_duplicate_ids(texts, similarity)
        )

    component_id = coalesce("root", "doc_id")
    return join_dimension(
        sketches.drop("registers"),
        components.withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with their columns unchanged."""
    dropped_ids = materialize_and_cleanup(
        find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return docs.join(dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "left_anti")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            list(zip(*map(similarity.sketch_of, chunk)))
            for chunk in _slice_batches(batches)
        )

    return with_computed_columns(
        repartition_if_small(texts),
        col("content"),
        sketch_texts,
        "size long, registers binary",
    ).drop("content")


def _find_links(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified near-duplicate links between sketched texts. Each text must have a unique id."""
    clusters = assign_component_groups(
        _find_candidate_links(sketches, similarity), "doc_id"
    )
    return _verify_links(clusters, sketches, texts, similarity)


def _find_links_with_duplicate_ids(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links using a surrogate id for each distinct (id, text) pair, then map back to the original ids.

    Rows are assigned to blocks by id, so an id with many texts could otherwise overflow its block.
    """
    distinct_texts = texts.dropna().distinct().withColumnRenamed("doc_id", "owner")
    rekeyed_texts = materialize_and_cleanup(
        distinct_texts.withColumn("doc_id", monotonically_increasing_id())
    )
    texts = rekeyed_texts.drop("owner")
    links = _find_links(
        materialize_and_cleanup(_compute_sketches(texts, similarity)).filter(
            "size > 0"
        ),
        texts,
        similarity,
    )
    for endpoint in ("a", "b"):
        id_mapping = rekeyed_texts.select(col("doc_id").alias(endpoint), "owner")
        links = (
            join_dimension(materialize_and_cleanup(links), id_mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("owner", endpoint)
        )
    return links


def _find_candidate_links(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate links between texts that share an LSH bucket and pass the likelihood test."""
    band_bytes = similarity.registers_per_band * REGISTER_DTYPE.itemsize
    band_hashes = [
        f"xxhash64({band}, substring(registers, {1 + band * band_bytes}, {band_bytes}))"
        for band in range(similarity.bands)
    ]
    entries = sketches.selectExpr(
        "doc_id", f"explode(array({', '.join(band_hashes)})) AS group"
    )

    layout_aggs = group_layout_aggregates(lit(1), _SKETCHES_PER_BLOCK)
    buckets = (
        entries.groupBy("group")
        .agg(*layout_aggs, F.sum(F.hash("doc_id")).alias("checksum"))
        .filter("members > 1")
    )
    # Very similar texts collide in most bands, so deduplicate buckets that have identical members.
    buckets = materialize_and_cleanup(
        latest(buckets, ["members", "first_id", "checksum"], ["group"]).drop(
            "members", "checksum"
        )
    )
    members = join_dimension(entries, buckets, "group").distinct()
    members = members.join(sketches.withColumnRenamed("registers", "content"), "doc_id")

    def link_all_to_pivot(oversized_groups: DataFrame) -> DataFrame:
        return oversized_groups.select("doc_id", "main_pivot")

    return link_within_groups(
        members, similarity.by_sketches, lit(1), _SKETCHES_PER_BLOCK, link_all_to_pivot
    )


def _verify_links(
    clusters: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare the full shingle sets within each candidate cluster and return the links that meet the threshold."""
    weight = greatest("size", lit(_SHINGLES_PER_BLOCK // _TEXTS_PER_BLOCK))

    def with_layout(members: DataFrame) -> DataFrame:
        members = materialize_and_cleanup(members)
        return join_dimension(
            members,
            materialize_and_cleanup(
                members.groupBy("group").agg(
                    *group_layout_aggregates(weight, _SHINGLES_PER_BLOCK)
                )
            ),
            "group",
        )

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [[similarity.shingles_of(text).view(np.int64) for text in chunk]]
            for chunk in _slice_batches(batches)
        )

    def link_oversized_groups(oversized_groups: DataFrame) -> DataFrame:
        oversized_groups = with_computed_columns(
            oversized_groups, col("content"), compute_shingles, "elements array<long>"
        )
        oversized_groups = materialize_and_cleanup(
            oversized_groups.withColumns(
                {"row": monotonically_increasing_id(), "label": col("follows")}
            )
        )
        regrouped = regroup_by_rare_elements(oversized_groups, similarity.percent)
        members = with_layout(
            regrouped.join(
                oversized_groups.select("row", "doc_id", "size", "content"), "row"
            )
        )
        return link_within_groups(
            members, similarity.by_full_sets, weight, _SHINGLES_PER_BLOCK
        )

    sizes = sketches.groupBy("doc_id").agg(F.sum("size").alias("size"))
    non_blank_texts = texts.filter(
        col("content").cast("string").rlike(r"[^\x20\x09-\x0D]")
    )
    members = with_layout(clusters.join(sizes, "doc_id")).join(
        non_blank_texts, "doc_id"
    )
    return link_within_groups(
        members,
        similarity.by_full_sets,
        weight,
        _SHINGLES_PER_BLOCK,
        link_oversized_groups,
    )


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    return (
        chunk.to_pylist()
        for batch in batches
        for chunk in slice_by_bytes(batch, _SLICE_BYTES)
    )
