"""Deterministic shuffling into equally sized shards, using a Feistel permutation of global row numbers.

A row's position depends only on its row number, the row count and a seed. This avoids sorting by a random key, and
lets a reader compute which row is in any slot without an index.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct, xxhash64

from forecourt.llm.arrays import GOLDEN_GAMMA, mix64
from forecourt.llm.tasks import with_computed_columns
from forecourt.operators.ordered import running_row_number, with_running_aggregates

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection on the integers in ``[0, size)``.

    The network permutes all integers of an even bit width. Out-of-range outputs are permuted again (cycle walking),
    which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed + GOLDEN_GAMMA * np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            # Undo the final swap so that the same network computes the inverse when the round keys are reversed.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered by ``order_by``, nulls first, with ties broken by a hash of all columns, so the result doesn't
    depend on input order or partitioning. Duplicate rows each get their own slot. Reading the shards round-robin,
    slot by slot, gives the same sequence for any number of shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    nested = df.select(struct("*").alias("row"), struct(*order_by).alias("key"))
    numbered = with_running_aggregates(
        nested,
        [],
        ["key", xxhash64(col("row").cast("string"))],
        number=running_row_number(),
    )
    permutation = FeistelPermutation(df.count(), seed)

    def compute_positions(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        return (
            np.divmod(permutation.forward(indices.to_numpy()), num_shards)
            for indices in batches
        )

    assigned = with_computed_columns(
        numbered, col("number") - 1, compute_positions, "slot long, shard int"
    )
    row_with_position = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return assigned.select(row_with_position.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows to ``shard=S/part=P`` partitions, each with one file of consecutive slots in order.

    Splitting shards into parts lets multiple tasks write a large shard in parallel. ``path`` must not already exist.
    """
    parts = df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(path)
