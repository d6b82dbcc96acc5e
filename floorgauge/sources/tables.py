"""Access to a job's input tables, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from floorgauge.sources.files import Folder
from floorgauge.sources.model import INPUTS, LOGS, TABLES
from floorgauge.sources.schema import Table
from floorgauge.sources.warehouse import Snapshot, Warehouse

LazyDataFrame = DataFrame | Callable[[], DataFrame]


class Tables:
    """DataFrames keyed by table. Callable entries are evaluated on first access and memoized."""

    def __init__(self, views: Mapping[Table, LazyDataFrame]):
        self._views = {
            table: cache(view) if callable(view) else view
            for table, view in views.items()
        }

    def __contains__(self, table: Table) -> bool:
        return table in self._views

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self:
            raise KeyError(f"the source has no table {table.name}")
        view = self._views[table]
        return view() if callable(view) else view

    def with_views(self, views: Mapping[Table, LazyDataFrame]) -> Tables:
        """Return a copy with the given views added or replaced."""
        return Tables({**self._views, **views})

    def map_logs(self, transform: Callable[[DataFrame], DataFrame]) -> Tables:
        """Return a copy with ``transform`` applied to each of the four logs."""
        return self.with_views(
            {log: lambda log=log: transform(self[log]) for log in LOGS}
        )


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a warehouse's latest version, or a folder with one ``<table>.parquet`` per table.

    Every table is read with its declared schema. A ``Tables`` instance is returned unchanged.
    """
    if isinstance(source, Tables):
        return source
    warehouse = Warehouse(spark, source)
    if version := warehouse.latest_version():
        return open_snapshot_tables(warehouse.snapshot(version))

    def read_table(table: Table) -> DataFrame:
        return spark.read.schema(table.ddl).parquet(
            f"{fspath(source)}/{table.name}.parquet"
        )

    file_names = Folder(spark, fspath(source)).names()
    available_tables = [
        table for table in INPUTS if f"{table.name}.parquet" in file_names
    ]
    if not available_tables:
        raise FileNotFoundError(
            f"{source} is neither a warehouse nor a folder of input tables"
        )
    return Tables({table: partial(read_table, table) for table in available_tables})


def open_snapshot_tables(snapshot: Snapshot) -> Tables:
    """Open the logs, dimensions, facts and other inputs in a warehouse snapshot."""
    return Tables(
        {table: partial(snapshot.read, table) for table in TABLES if table in snapshot}
    )
