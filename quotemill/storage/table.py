"""Keyed Parquet tables with atomic commits.

Parquet has no ``MERGE``, and overwriting a folder in place loses rows if the job fails midway.
Each write therefore goes to a new folder, and a small manifest listing the table's current folders
is committed last. Readers see either the old snapshot or the new one. A table supports one writer
at a time, but compaction may run concurrently with that writer.
"""

import json
import math
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.types import StructType

from quotemill.operators.constraints import enforce_constraints
from quotemill.storage.files import Folder

PIECE_COLUMN = "piece_no"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_MANIFEST_DIR = "manifests"
# Data folder name prefixes: one for a single unmerged append, one for all other writes.
_FRESH, _SETTLED = "piece", "data"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints, partitioning and merge behavior.

    Attributes:
        name: ``layer.table``.
        schema: Columns and types as DDL.
        key: Primary key columns; empty for an append-only log.
        required: Non-nullable columns in addition to the key.
        partition_by: SQL partition expression, so that a write touches only the affected
            partitions. In a keyed table it must depend only on the key.
        fold: For a merge-on-read table, merges all delta rows for a key into one row.
            Its input has an extra column, ``piece_no``, that increases with every write.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class LastWriteWins:
    """A merge function that keeps the most recently written row for each key."""

    key: tuple[str, ...]

    def __call__(self, deltas_df: DataFrame) -> DataFrame:
        columns = [name for name in deltas_df.columns if name != PIECE_COLUMN]
        agg_exprs = [
            max_by(name, PIECE_COLUMN).alias(name)
            for name in columns
            if name not in self.key
        ]
        return deltas_df.groupBy(*self.key).agg(*agg_exprs).select(*columns)


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. A table commits each batch at most once."""

    stream_id: str
    number: int


_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: _PartitionFolders = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    compactions: int = 0

    @property
    def revision(self) -> int:
        return self.version - self.compactions

    def holds(self, batch: MicroBatch | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.stream_id, -1) >= batch.number
        )

    def folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [folder for name in partitions for folder in self.folders.get(name, [])]

    def fresh_folders(self, partition: str) -> list[str]:
        return [
            folder
            for folder in self.folders_of([partition])
            if folder.startswith(_FRESH)
        ]

    def file_name(self) -> str:
        return f"{_MANIFEST_DIR}/{self.version:012d}.json"

    def needs(self) -> set[str]:
        """Return this manifest's file name and the top-level data folders it references."""
        return {
            self.file_name(),
            *(name.split("/")[0] for name in self.folders_of(self.folders)),
        }


class Table:
    """A versioned Parquet table stored at ``path``.

    Args:
        max_pieces: The number of appends to a partition that are merged into one folder.
        retention_seconds: How long a superseded version stays readable. After that, this
            instance deletes the expired files it wrote; see :meth:`unused_folders` for the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        max_pieces: int = 32,
        retention_seconds: float = 3_600,
    ):
        self.spark = spark
        self.spec = spec
        self._home = Folder(spark, path)
        self._max_pieces = max_pieces
        self._retention_seconds = retention_seconds
        self._own_last_used: dict[str, float] = {}
        self._seen = _Manifest()
        self._listed_at = -math.inf
        self._publishing = threading.Lock()
        self._stored_schema = (
            f"{spec.schema}, {PIECE_COLUMN} bigint" if spec.fold else spec.schema
        )

    def create(self) -> "Table":
        """Create an empty table if it does not exist, and return the table."""
        manifest = self._latest()
        if not manifest.version:
            self._publish(manifest, lambda _: {})
        return self

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._latest().version > 0

    def partitions(self) -> list[str]:
        """Return the table's partitions in sorted order."""
        return sorted(self._latest().folders)

    def revision(self) -> int:
        """Return the revision number, which increases with every commit except compactions."""
        return self._latest().revision

    def partitions_since(self, revision: int) -> list[str]:
        """Return the partitions that were written after a :meth:`revision`."""
        partition_folders = self._latest().folders.items()
        return sorted(
            name
            for name, paths in partition_folders
            if int(paths[-1].split("-")[1]) > revision
        )

    def last_batch(self, stream_id: str) -> int:
        """Return the last committed batch number for a stream, or -1 if there is none."""
        return self._latest().last_batches.get(stream_id, -1)

    def note_batch(self, batch: MicroBatch) -> None:
        """Mark a batch as committed when the table already contains its data."""
        self._publish(self._latest(), lambda folders: folders, batch)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        existing = self.partitions()
        if not existing or not self.spec.partition_by:
            return existing
        partitions_df = df.selectExpr(
            f"{self.spec.partition_by} AS {_PARTITION_COLUMN}"
        ).distinct()
        affected = {
            name
            for (name,) in partitions_df.selectExpr(
                f"string({_PARTITION_COLUMN})"
            ).collect()
        }
        return [name for name in existing if name in affected]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._latest()
        if not manifest.version:
            raise FileNotFoundError(
                f"there is no table {self.spec.name} at {self._home.path}"
            )
        return self._current_rows(
            manifest, manifest.folders if partitions is None else partitions
        )

    def replace(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        manifest = self._latest()
        if not manifest.holds(batch):
            new_folders = self._write(df, manifest.revision + 1)
            self._publish(manifest, lambda _: new_folders, batch)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        manifest = self._latest()
        to_drop = set(partitions)
        new_folders = self._write(df, manifest.revision + 1)
        self._publish(
            manifest, lambda folders: _drop_partitions(folders, to_drop) | new_folders
        )

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        expired: Iterable[str] = (),
    ) -> None:
        """Append rows to a log, or one delta row per key to a merge-on-read table.

        Consecutive small appends are merged inline, once. A stream therefore writes each row at
        most twice, and no batch has to wait for a full partition rewrite.
        The ``expired`` partitions are dropped in the same commit.
        """
        manifest, expired = self._latest(), set(expired)
        if manifest.holds(batch):
            return
        new_folders = self._write(df, manifest.revision + 1, _FRESH)
        deltas = {name: manifest.fresh_folders(name) for name in new_folders}
        to_merge = [
            path
            for paths in deltas.values()
            if len(paths) >= self._max_pieces
            for path in paths
        ]
        merged_folders = (
            self._write(self._merged_rows(to_merge), manifest.revision)
            if to_merge
            else {}
        )

        def apply_append(folders: _PartitionFolders) -> _PartitionFolders:
            folders = _drop_partitions(
                _replace_folders(folders, deltas, merged_folders), expired
            )
            return folders | {
                name: folders.get(name, []) + paths
                for name, paths in new_folders.items()
            }

        self._publish(manifest, apply_append, batch)

    def compact(self, min_folders: int = 2) -> None:
        """Compact each partition with at least ``min_folders`` folders into one, for faster reads.

        Concurrent appends are preserved and ordered after the compacted rows.
        """
        manifest = self._latest()
        fragmented = [
            name
            for name, paths in manifest.folders.items()
            if len(paths) >= min_folders
        ]
        if fragmented:
            new_folders = self._write(
                self._current_rows(manifest, fragmented), manifest.revision
            )
            self._publish(
                None,
                lambda folders: _replace_folders(
                    folders, manifest.folders, new_folders
                ),
            )

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert rows with unique keys, fully replacing any existing row with the same key.

        A table that merges with :class:`LastWriteWins` writes only the incoming rows. Any other
        table rewrites the affected partitions.
        """
        if isinstance(self.spec.fold, LastWriteWins):
            return self.append(df, batch)
        manifest = self._latest()
        if manifest.holds(batch):
            return
        new_folders = self._write(df, manifest.revision + 1)
        retained_folders = {}
        if manifest.folders_of(new_folders):
            incoming_df = self._scan([folder for (folder,) in new_folders.values()])
            existing_df = self._current_rows(manifest, new_folders)
            retained_df = existing_df.join(incoming_df, list(self.spec.key), "anti")
            retained_folders = self._write(retained_df, manifest.revision)
        merged_folders = {
            name: retained_folders.get(name, []) + new_folders[name]
            for name in new_folders
        }
        self._publish(manifest, lambda folders: folders | merged_folders, batch)

    def load(self, df: DataFrame) -> int:
        """Enforce not-null and unique-key constraints, upsert ``df`` and return its row count."""
        report = enforce_constraints(
            df, self.spec.name, self.spec.key, self.spec.required
        )
        self.upsert(df)
        return report.row_count

    def unused_folders(self) -> list[str]:
        """List data folders to clean up: those no version in the retention period references.

        Recently modified folders are excluded, since a running job may be about to commit them.
        """
        cutoff = time.time() - self._retention_seconds
        names = self._manifest_names()
        old_names = set(self._home.names(_MANIFEST_DIR, before=cutoff))
        # A version is in use until the next one is committed.
        retained = [
            name
            for name, successor in zip_longest(names, names[1:])
            if successor not in old_names
        ]
        referenced = set().union(*(self._manifest(name).needs() for name in retained))
        candidates = (
            n
            for n in self._home.names(before=cutoff)
            if n.startswith((_FRESH, _SETTLED))
        )
        return [
            f"{self._home.path}/{name}" for name in candidates if name not in referenced
        ]

    def _current_rows(
        self, manifest: _Manifest, partitions: Iterable[str]
    ) -> DataFrame:
        partitions = list(partitions)
        fragmented = [
            name for name in partitions if len(manifest.folders_of([name])) > 1
        ]
        if not self.spec.fold or not fragmented:
            return self._scan(manifest.folders_of(partitions)).drop(PIECE_COLUMN)
        compacted_df = self._scan(
            manifest.folders_of(sorted(set(partitions) - set(fragmented)))
        )
        return compacted_df.drop(PIECE_COLUMN).unionByName(
            self._merged_rows(manifest.folders_of(fragmented))
        )

    def _merged_rows(self, folders: list[str]) -> DataFrame:
        deltas_df = self._scan(folders)
        return self.spec.fold(deltas_df) if self.spec.fold else deltas_df

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._home.path}/{folder}" for folder in folders]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self._column_types()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _write(
        self, df: DataFrame, revision: int, prefix: str = _SETTLED
    ) -> _PartitionFolders:
        """Cast ``df`` to the table schema, write it to a new folder and return paths by partition."""
        name = f"{prefix}-{revision:09d}-{uuid.uuid4().hex[:12]}"
        if self.spec.fold:
            df = df.withColumn(PIECE_COLUMN, lit(revision))
        df = df.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self._column_types())
        )
        partition_columns = [_PARTITION_COLUMN] if self.spec.partition_by else []
        if partition_columns:
            df = df.withColumn(_PARTITION_COLUMN, expr(self.spec.partition_by))
        if partition_columns and self.spec.key:
            # Rebalance to even out file sizes: small partitions are coalesced and large ones split.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        if self.spec.key:
            df = df.sortWithinPartitions(*partition_columns, *self.spec.key)
        df.write.partitionBy(*partition_columns).parquet(f"{self._home.path}/{name}")
        self._own_last_used[name] = time.monotonic()
        return self._folders_in(name)

    def _folders_in(self, data_folder: str) -> _PartitionFolders:
        if not self.spec.partition_by:
            return {_DEFAULT_PARTITION: [data_folder]}
        prefix = f"{_PARTITION_COLUMN}="
        subfolders = [
            name for name in self._home.names(data_folder) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): [f"{data_folder}/{name}"] for name in subfolders
        }

    def _column_types(self) -> list[tuple[str, str]]:
        schema = StructType.fromDDL(self._stored_schema)
        return [(column.name, column.dataType.simpleString()) for column in schema]

    def _latest(self) -> _Manifest:
        """Return the latest manifest, using the cached one when possible.

        The cache is valid if no successor exists and none could have expired since the last listing.
        """
        manifest, now = self._seen, time.monotonic()
        successor = _Manifest(manifest.version + 1).file_name()
        if now - self._listed_at >= self._retention_seconds / 10 or self._home.holds(
            successor
        ):
            names = self._manifest_names()
            manifest = self._manifest(names[-1]) if names else _Manifest()
            self._seen, self._listed_at = manifest, now
        return manifest

    def _manifest_names(self) -> list[str]:
        return [
            name for name in self._home.names(_MANIFEST_DIR) if name.endswith(".json")
        ]

    def _manifest(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._home.read_text(f"{_MANIFEST_DIR}/{name}")))

    def _publish(
        self,
        base: _Manifest | None,
        update_folders: Callable[[_PartitionFolders], _PartitionFolders],
        batch: MicroBatch | None = None,
    ) -> None:
        """Commit an update to the latest manifest's folders. ``base`` is None for a compaction."""
        with self._publishing:
            while True:
                latest = self._latest()
                if base and base.revision != latest.revision:
                    raise FileExistsError(
                        f"{self.spec.name} was changed by another job meanwhile"
                    )
                manifest = _Manifest(
                    latest.version + 1,
                    update_folders(latest.folders),
                    latest.last_batches
                    | ({batch.stream_id: batch.number} if batch else {}),
                    latest.compactions + (base is None),
                )
                with suppress(FileExistsError):
                    self._home.publish_text(
                        manifest.file_name(), json.dumps(asdict(manifest))
                    )
                    break
            self._seen = manifest
            self._own_last_used[manifest.file_name()] = time.monotonic()
            self._remove_own_expired(in_use=latest.needs() | manifest.needs())

    def _remove_own_expired(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for name, last_used in list(self._own_last_used.items()):
            if name in in_use:
                self._own_last_used[name] = now
            elif now - last_used >= self._retention_seconds:
                self._home.remove(name)
                del self._own_last_used[name]


def _drop_partitions(
    folders: _PartitionFolders, partitions: set[str]
) -> _PartitionFolders:
    return {name: paths for name, paths in folders.items() if name not in partitions}


def _replace_folders(
    folders: _PartitionFolders, old: _PartitionFolders, new: _PartitionFolders
) -> _PartitionFolders:
    """Replace each partition's ``old`` folders, if all are still present, with its ``new`` ones."""
    updated = dict(folders)
    for name, new_paths in new.items():
        current_paths = folders.get(name, [])
        old_paths = old[name]
        if set(old_paths) <= set(current_paths):
            start = current_paths.index(old_paths[0])
            updated[name] = (
                current_paths[:start]
                + new_paths
                + current_paths[start + len(old_paths) :]
            )
    return updated
