"""Pack documents into training sequences using best-fit decreasing, repacking until certified optimal where possible.

Each partition is packed independently and compared with a lower bound on its sequence count. A partition that meets
its bound is provably optimal and is finalized. The others keep their full sequences and reshuffle the rest for
repacking.
"""

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.arrays import concat_ranges
from forecourt.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from forecourt.llm.byte_tokens import byte_bpe_encoder, load_byte_bpe
from forecourt.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    repartition_if_small,
    materialize_and_cleanup,
    materialize_with_metrics,
)
from forecourt.operators.ordered import running_row_number, with_running_aggregates

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, gap long, is_open boolean"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids_crc32`` and, optionally,
    ``ids``. Only a document's first piece can be shorter than ``capacity``. Null or empty text yields just ``end_id``.
    Rows with a duplicate or null ``doc_id`` are processed like any other row.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_byte_bpe(tokenizer_path)
    )

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        encoder = byte_bpe_encoder(tokenizer_broadcast.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for encoded in encoder.encode_batches([batch["text"]]):
                doc_indices, *columns, ids = _split_encoded(encoded, capacity, end_id)
                yield [
                    doc_ids.take(doc_indices),
                    *columns,
                    *([ids] if with_ids else []),
                ]
                doc_ids = doc_ids[len(encoded) :]

    text = coalesce(make_valid_utf8("text"), lit(""))
    texts = repartition_if_small(docs).select(
        col("doc_id").cast("long"), text.alias("text")
    )
    return map_batches(
        texts,
        tokenize_batches,
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = 50_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    ``gap`` is the optimality gap: the number of sequences above the lower bound in the partition that last packed the
    piece. Reshuffling stops when all partitions meet their bound, when a round saves no sequences, or after
    ``max_exchanges`` rounds; a round never increases the sequence count. Ties are broken by ``doc_id`` and ``piece``,
    so the result doesn't depend on input order or partitioning.
    """
    indexed_pieces = materialize_and_cleanup(
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    sort_cols = ["piece.doc_id", "piece.piece", "piece.ids_crc32", "row"]
    keys = indexed_pieces.select(struct(*sort_cols).alias("key"), "row", "piece.length")
    items, metrics = materialize_with_metrics(
        with_running_aggregates(keys, [], ["key"], item=running_row_number()).drop(
            "key"
        ),
        pieces=count("*"),
    )

    def repack_partition(partition: Columns) -> list[np.ndarray]:
        return _repack(partition, capacity)

    pending = items.select(
        "item",
        "length",
        col("item").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    num_open_pieces = num_open_sequences = metrics["pieces"]
    finalized = []
    for iteration in range(max_exchanges + 1):
        num_partitions = max(1, math.ceil(num_open_pieces / pieces_per_partition))
        partitioned = pending.withColumn(
            "partition",
            pmod(xxhash64("sequence_id", lit(iteration)), lit(num_partitions)),
        )
        is_first = col("offset") == 0
        packed, metrics = materialize_with_metrics(
            map_groups(partitioned, ["partition"], repack_partition, _PLACEMENT_SCHEMA),
            sequences=count_if(is_first),
            open_sequences=count_if(is_first & col("is_open")),
            open_pieces=count_if("is_open"),
        )
        finalized.append(packed.filter(~col("is_open")))
        pending = packed.filter("is_open")
        if (
            num_partitions == 1
            or not metrics["open_pieces"]
            or metrics["sequences"] == num_open_sequences
        ):
            break
        num_open_pieces = metrics["open_pieces"]
        num_open_sequences = metrics["open_sequences"]

    placements = reduce(DataFrame.union, finalized, pending).join(
        items.select("item", "row"), "item"
    )
    piece_struct = col("piece")
    for name in ("sequence_id", "offset", "gap"):
        piece_struct = piece_struct.withField(name, col(name))
    return (
        indexed_pieces.join(placements, "row")
        .select(piece_struct.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_encoded(encoded: pa.ListArray, capacity: int, end_id: int) -> list:
    """Split ``encoded`` into pieces and return each one's source row, piece index, start, length, checksum and ids."""
    doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (doc_lengths - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    piece_offsets = np.append(0, np.cumsum(lengths))
    checksums = [
        zlib.crc32(ids[start:end])
        for start, end in zip(piece_offsets.tolist(), piece_offsets[1:].tolist())
    ]
    return [
        doc_indices,
        piece_indices,
        ends - lengths,
        lengths,
        checksums,
        pa.ListArray.from_arrays(piece_offsets.astype(np.int32), ids),
    ]


def _repack(partition: Columns, capacity: int) -> list[np.ndarray]:
    """Repack a partition of whole sequences, keeping the existing packing unless the new one uses fewer sequences."""
    order = np.argsort(partition["item"])
    column_names = ("item", "length", "sequence_id", "offset")
    items, lengths, sequence_ids, offsets = (
        partition[name][order] for name in column_names
    )
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit into {capacity}"
        )
    first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets == 0):
        sequence_ids = items[first_item_indices]
        offsets = new_offsets

    _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    sequence_lengths = np.bincount(sequence_indices, lengths)
    gap = len(sequence_lengths) - bin_count_lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )
    is_open = (sequence_lengths[sequence_indices] < capacity) & (gap > 0)
    return [items, lengths, sequence_ids, offsets, np.full(len(items), gap), is_open]
