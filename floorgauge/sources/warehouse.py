"""A versioned Parquet warehouse with atomic multi-table commits.

Every write goes to a new folder. A change is committed by writing a numbered manifest that lists
each table's current folders. Files are never modified or deleted, so readers get snapshot
isolation and a failed job needs no cleanup. Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from os import PathLike, fspath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.sources.files import Folder
from floorgauge.sources.schema import Table, oversized_as_constraint_error
from floorgauge.sources.scratch import scratch_dir

_PARTITION_COLUMN = "part"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job has committed since this transaction's base version."""


@dataclass
class _VersionManifest:
    """The contents of a version's manifest file. Folders are relative to the warehouse root."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    highest_keys: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition(f"/{_PARTITION_COLUMN}=")[2])


class Snapshot:
    """A view of the tables at one version. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str, manifest: _VersionManifest):
        self.spark = spark
        self._root = root
        self._version = manifest

    def __contains__(self, table: Table) -> bool:
        return table.name in self._version.folders

    @property
    def marks(self) -> dict[str, int]:
        """Progress counters that jobs commit along with their data."""
        return self._version.marks

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions``."""
        folders = self._folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._scan(table, folders)

    def partitions(self, table: Table) -> set[int]:
        """Return the non-empty partitions of a partitioned table."""
        return {_parse_partition_value(folder) for folder in self._folders(table)}

    def partitions_for(self, table: Table, df: DataFrame) -> set[int]:
        """Return the existing partitions that may contain rows matching ``df``."""
        existing = self.partitions(table)
        if len(existing) <= 1:
            return existing
        return existing & {
            row[0] for row in df.selectExpr(table.partition).distinct().collect()
        }

    def highest_key(self, table: Table) -> int:
        """Return an upper bound on the table's keys, scanning the table if none was recorded."""
        if table.name in self._version.highest_keys:
            return self._version.highest_keys[table.name]
        if not self._folders(table):
            return 0
        return self.read(table).agg(F.max(table.key)).first()[0] or 0

    def _folders(self, table: Table) -> list[str]:
        return self._version.folders.get(table.name, [])

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = (f"{self._root}/{folder}" for folder in folders)
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Transaction(Snapshot):
    """An uncommitted version that reads its own writes. Threads may write to different tables.

    Each task writes one file per partition that it has rows for. If the rows were shuffled and
    span many partitions, ``regroup`` avoids many small files at the cost of an extra shuffle.
    """

    def append(self, table: Table, df: DataFrame, regroup: bool = False) -> DataFrame:
        """Append rows to a table and return them as stored."""
        return self._write(table, df, self._folders(table), regroup)

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose key is not already in the table."""
        partitions = self.partitions_for(table, df) if table.partition else None
        new_df = df.join(self.read(table, partitions), table.key, "left_anti")
        self.append(table, new_df, regroup=True)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        regroup: bool = False,
    ) -> DataFrame:
        """Overwrite a table, or only the given partitions, and return the new rows as stored."""
        retained = []
        if partitions is not None:
            retained = [
                f
                for f in self._folders(table)
                if _parse_partition_value(f) not in partitions
            ]
        return self._write(table, df, retained, regroup)

    def replace_matching(
        self, table: Table, keys_df: DataFrame, new_df: DataFrame | None = None
    ) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, then insert ``new_df``."""
        partitions = self.partitions_for(table, keys_df)
        result_df = self.read(table, partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        if new_df is not None:
            result_df = result_df.unionByName(table.conform(new_df))
        self.replace(table, result_df, partitions, regroup=True)

    def note_highest_key(self, table: Table, key: int) -> None:
        """Record the highest key to avoid a scan. Call after writing, as each write clears it."""
        self._version.highest_keys[table.name] = key

    def _write(
        self, table: Table, df: DataFrame, retained: list[str], regroup: bool
    ) -> DataFrame:
        folder = f"{table.name}/{uuid4().hex}"
        path = f"{self._root}/{folder}"
        df = table.conform(df)
        codec = "zstd" if table.packed else None
        if table.partition is None:
            df.write.parquet(path, compression=codec)
            written = [folder]
        else:
            df = df.withColumn(
                _PARTITION_COLUMN, F.expr(f"coalesce({table.partition}, 0)")
            )
            if regroup:
                df = df.hint("rebalance", _PARTITION_COLUMN)
            if table.order:
                df = df.sortWithinPartitions(_PARTITION_COLUMN, *table.order)
            df.write.partitionBy(_PARTITION_COLUMN).parquet(path, compression=codec)
            names = Folder(self.spark, path).names()
            written = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
        self._version.folders[table.name] = retained + written
        self._version.highest_keys.pop(table.name, None)
        return self._scan(table, written)


class Warehouse:
    """The warehouse at ``root``, or if omitted, a temporary one that ends with the application."""

    def __init__(self, spark: SparkSession, root: str | PathLike | None = None):
        self.spark = spark
        self.root = (
            scratch_dir(spark, "warehouse")
            if root is None
            else fspath(root).rstrip("/")
        )
        self._versions = Folder(spark, f"{self.root}/_versions")

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there are no commits."""

        def is_missing(version: int) -> bool:
            return not self._versions.holds(f"{version}.json")

        # Versions are contiguous, so an exponential search finds the latest without a full listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version``, which defaults to the latest."""
        target_version = self.latest_version() if version is None else version
        return Snapshot(self.spark, self.root, self._load(target_version))

    @contextmanager
    def update(self, base: int | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error.

        It starts from version ``base`` (default: latest), which must still be the latest at commit.
        """
        version = self.latest_version() if base is None else base
        manifest = self._load(version)
        with oversized_as_constraint_error():
            yield Transaction(self.spark, self.root, manifest)
        try:
            self._versions.write_new_text(
                f"{version + 1}.json", json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root} changed during this update"
            ) from error

    def _load(self, version: int) -> _VersionManifest:
        if version == 0:
            return _VersionManifest()
        return _VersionManifest(
            **json.loads(self._versions.read_text(f"{version}.json"))
        )
