"""A versioned Parquet table with atomic multi-partition overwrites and snapshot isolation for readers."""

import json
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import files
from forecourt.sources.parquet import read_subfolders, write_balanced, write_counted

PartitionValue = date | int | str | None

# Spark's placeholder for a null value in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table whose current data folders are tracked by a versioned manifest.

    Each write goes to a new folder and becomes visible when its manifest is committed. Failed writes are
    therefore never visible, a DataFrame stays pinned to the snapshot it was read from, and a job can
    overwrite the rows it reads. Only one writer at a time is supported.

    A long-running writer, such as a stream, deletes its own write folders once they have been unreferenced
    for ``keep_seconds``. Folders from earlier runs are never deleted; see ``unused_folders``.

    Each manifest also stores ``notes``: small metadata values, such as a stream's last batch id, that must
    be committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        keep_seconds: float = 3600,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.keep_seconds = keep_seconds
        self._own_writes: dict[files.ManagedFolder, float] = {}

    def exists(self) -> bool:
        return files.exists(self.spark, self._version_file(1))

    def note(self, name: str, default: Any = None) -> Any:
        return self._current().notes.get(name, default)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must be skipped on replay."""
        return self.note("batch_id", -1) >= batch_id

    def partitions(self) -> list[str]:
        """Return the non-null values of all non-empty partitions, as strings."""
        return sorted(self._current().folders.keys() - {_NULL_PARTITION})

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, all others are pruned before file listing."""
        folders = self._current().folders
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & _format_partition_values(partitions)
        )
        paths = [f"{self.path}/{folders[value]}" for value in sorted(selected)]
        return read_subfolders(self.spark, self.path, paths, self.schema)

    def overwrite(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the entire table with ``rows`` and return the row count."""
        return self._write(self._current(), rows, {}, notes)

    def replace(
        self, rows: DataFrame, partitions: Iterable[PartitionValue] = (), **notes: Any
    ) -> int:
        """Overwrite the partitions present in ``rows`` and drop any listed ``partitions`` that receive no rows."""
        manifest = self._current()
        replaced_values = _format_partition_values(partitions)
        retained = {
            value: folder
            for value, folder in manifest.folders.items()
            if value not in replaced_values
        }
        return self._write(manifest, rows, retained, notes)

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or failed writes. A retention job may delete them when no writer is active."""
        write_dirs = (
            f"write={name}"
            for name in files.list_suffixes(self.spark, self.path, "write=")
        )
        all_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._folders_of(write_dir).values()
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders - set(self._current().folders.values())
        )

    def _write(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        retained: dict[str, str],
        notes: dict[str, Any],
    ) -> int:
        write_dir = files.ManagedFolder(
            self.spark, self.path, f"write=v{manifest.number + 1}"
        )
        if self.partition_by:
            row_count = write_balanced(
                rows.to(self.schema), write_dir.path, self.partition_by
            )
        else:
            row_count = write_counted(rows.to(self.schema), write_dir.path)
        new_manifest = _Manifest(
            manifest.number + 1,
            retained | self._folders_of(write_dir.name),
            manifest.notes | notes,
        )
        files.write_text(
            self.spark, f"{write_dir.path}/_version", json.dumps(asdict(new_manifest))
        )
        files.move(
            self.spark,
            f"{write_dir.path}/_version",
            self._version_file(new_manifest.number),
        )

        self._own_writes[write_dir] = time.monotonic()
        self._expire_own_writes(in_use=(manifest, new_manifest))
        return row_count

    def _expire_own_writes(self, in_use: Iterable[_Manifest]) -> None:
        referenced_dirs = {
            folder.partition("/")[0]
            for manifest in in_use
            for folder in manifest.folders.values()
        }
        for write_dir, last_used in list(self._own_writes.items()):
            if write_dir.name in referenced_dirs:
                self._own_writes[write_dir] = time.monotonic()
            elif time.monotonic() - last_used >= self.keep_seconds:
                write_dir.remove()
                del self._own_writes[write_dir]

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.partition_by:
            return {_UNPARTITIONED: write_dir}
        partition_values = files.list_suffixes(
            self.spark, f"{self.path}/{write_dir}", f"{self.partition_by}="
        )
        return {
            value: f"{write_dir}/{self.partition_by}={value}"
            for value in partition_values
        }

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _current(self) -> _Manifest:
        """Load the latest manifest.

        Streams create too many versions to list. They are consecutive, so exponential search finds the latest.
        """
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._version_file(version)))
        )


def _format_partition_values(partitions: Iterable[PartitionValue]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}
