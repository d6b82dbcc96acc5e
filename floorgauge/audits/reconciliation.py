"""Reconciliation of the logs against the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.plans.lookups import with_dimension_code
from floorgauge.reports.monthly import aggregate_monthly_totals
from floorgauge.sources.model import DIM_MACHINE
from floorgauge.sources.tables import Source, open_tables

_METRIC_TYPES = {
    "logged_scrap": "bigint",
    "oee_scrap": "bigint",
    "event_scrap": "bigint",
    "logged_stop_sec": "decimal(20,6)",
    "oee_stop_sec": "decimal(20,2)",
    "event_stop_sec": "decimal(20,2)",
}


def fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare scrap and unplanned downtime per machine and month across the logs and fact tables.

    Some differences are expected. The OEE fact counts a stop once per product and excludes shifts
    and quality counts with no production run. The event facts exclude unknown reasons. A persisted
    fact table may be stale.
    """
    tables = open_tables(spark, source)
    subtotals = aggregate_monthly_totals(spark, tables, logged=True)
    subtotals = subtotals.withColumn(
        "event_stop_sec", F.expr("0.6 * event_centiminutes")
    )
    metrics = (
        F.zeroifnull(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in _METRIC_TYPES.items()
    )
    totals = subtotals.groupBy("machine_key", "month_key").agg(*metrics)
    return with_dimension_code(totals, tables, DIM_MACHINE).select(
        "machine_code", "month_key", *_METRIC_TYPES
    )
