"""Point-in-time views of the logs, and views that exclude voided shifts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.sources.model import SHIFT_LOG
from floorgauge.sources.tables import Tables


def _created_before(cutoff: datetime) -> Column:
    return (F.col("created_at") < cutoff).eqNullSafe(True)


def logs_before(tables: Tables, cutoff: datetime) -> Tables:
    """Filter the logs to rows with a non-null ``created_at`` before ``cutoff``."""
    return tables.map_logs(lambda df: df.filter(_created_before(cutoff)))


def logs_since(tables: Tables, cutoff: datetime) -> Tables:
    """Filter the logs to rows whose ``created_at`` is at or after ``cutoff``, or is null."""
    return tables.map_logs(lambda df: df.filter(~_created_before(cutoff)))


def exclude_shifts(tables: Tables, shifts_df: DataFrame) -> Tables:
    """Filter out the given shifts, which also excludes their child records from the facts."""
    ids_df = shifts_df.select("shift_log_id").distinct()
    return tables.with_views(
        {SHIFT_LOG: tables[SHIFT_LOG].join(ids_df, "shift_log_id", "anti")}
    )
