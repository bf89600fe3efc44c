"""A persisted replica of a shop table, kept up to date through change data capture (CDC)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, pmod

from forecourt.operators.keyed import latest
from forecourt.schemas import BIGINT, BOOLEAN, ShopTable, columns
from forecourt.sources.scratch import materialize_measured
from forecourt.sources.shop import Shop
from forecourt.sources.versioned import VersionedTable

_MAX_BUCKETS = 50_000


class CdcMirror:
    """A replica of ``table`` in ``shop``, with all merged changes applied.

    Each row stores the ``log_pos`` of its last change, and deleted rows are kept as tombstones. The highest
    log position wins, so changes may arrive out of order or more than once.

    Rows are partitioned into blocks by id range, and a merge rewrites only the affected blocks. New and
    recently changed rows have the highest ids, so few blocks are affected.
    """

    def __init__(
        self, shop: Shop, table: ShopTable, path: str, rows_per_block: int = 4_000_000
    ):
        self.shop = shop
        self.table = table
        self.rows_per_block = rows_per_block
        self._row = columns(*table.schema, log_pos=BIGINT, deleted=BOOLEAN)
        self.stored = VersionedTable(
            shop.spark,
            path,
            columns(*self._row, id_block=BIGINT),
            partition_by="id_block",
        )

    def read(self) -> DataFrame:
        """Return the non-deleted rows with the ``log_pos`` of their last change, or null if never changed."""
        df = self.stored.read() if self.stored.exists() else self._starting_rows()
        return df.filter(~col("deleted")).select(*self.table.schema.names, "log_pos")

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply ``row_changes`` atomically. Streaming callers pass ``batch_id`` so replayed batches are skipped."""
        if batch_id is not None and self.stored.has_batch(batch_id):
            return
        layout = self.stored.note("layout") or self._choose_layout()
        id_block = _id_bucket(**layout)
        changes, metrics = materialize_measured(
            latest(changes.to(self._row), ["id"], ["log_pos"]),
            blocks=collect_set(id_block),
        )
        existing = (
            self.stored.read(metrics["blocks"]).drop("id_block")
            if self.stored.exists()
            else self._starting_rows()
        )

        upserts = latest(
            existing.join(changes, "id", "left_semi").unionByName(changes),
            ["id"],
            ["log_pos"],
        )
        merged = existing.join(changes, "id", "left_anti").unionByName(upserts)
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        self.stored.replace(
            merged.withColumn("id_block", id_block), layout=layout, **batch_metadata
        )

    def _starting_rows(self) -> DataFrame:
        return (
            self.shop.read(self.table).withColumn("deleted", lit(False)).to(self._row)
        )

    def _choose_layout(self) -> dict[str, int]:
        """Size blocks from the actual id density, allowing 8x table growth before block numbers wrap around."""
        row_count, min_id, max_id = (
            self.shop.read(self.table).agg(count("*"), F.min("id"), F.max("id")).first()
        )
        if row_count == 0:
            return {"width": self.rows_per_block, "blocks": 8}
        initial_blocks = min(
            math.ceil(row_count / self.rows_per_block), _MAX_BUCKETS // 8
        )
        return {
            "width": min((max_id - min_id) // initial_blocks + 1, 2**62),
            "blocks": 8 * initial_blocks,
        }


def _id_bucket(width: int, blocks: int) -> Column:
    return pmod(expr(f"id div {width}"), lit(blocks))
