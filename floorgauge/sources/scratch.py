"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from floorgauge.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return the path of a new, empty folder that every executor can access.

    It is removed when the enclosing ``scratch_scope`` exits, or else when the application ends.
    """
    folder = TemporaryFolder(spark, _shared_root(spark), f"floorgauge-{label}")
    if (cleanup := _scope.get()) is not None:
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit. DataFrames backed by them must not outlive it."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table and reading them back.

    The copy survives executor loss, and its file sizes tell Spark whether it can be broadcast.
    If it is too large, Spark can still apply skew join optimization, which is not possible for an
    aggregate computed on the join key in the same query.
    """
    return materialize_from(rows.sparkSession, lambda: rows)


def materialize_from(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and remove its intermediate scratch tables."""
    path = f"{scratch_dir(spark, 'step')}/rows"
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows``. Faster than ``materialize``, but records no size stats."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_root(rows.sparkSession))
    return rows.checkpoint()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    local_temp_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(TemporaryFolder(spark, local_temp_uri, "floorgauge").path)
    return sc.getCheckpointDir()
