"""Audits of the staged logs. They join no dimensions, so they also cover rows the facts drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import DAY, HOUR, WEEK, elapsed_micros, exact_seconds
from floorgauge.operators.combine import union_by_name, union_with_label
from floorgauge.operators.duplicates import find_duplicate_rows
from floorgauge.operators.sizing import join_parents
from floorgauge.plans.summaries import (
    SHIFT_PRODUCT_KEY,
    aggregate_quality_counts,
    aggregate_production_runs,
    compute_shift_durations,
)
from floorgauge.sources.model import (
    CHILD_LOGS,
    LOGS,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.schema import Table
from floorgauge.sources.tables import Source, open_tables


def staging_verification(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each log and the quality rows with no matching production run."""
    tables = open_tables(spark, source)
    checks = {log.name: tables[log].selectExpr("count(*) AS row_count") for log in LOGS}
    checks["orphan_quality_rows"] = (
        tables[QUALITY_LOG]
        .groupBy(*SHIFT_PRODUCT_KEY)
        .count()
        .join(
            tables[PRODUCTION_LOG].select(*SHIFT_PRODUCT_KEY).distinct(),
            SHIFT_PRODUCT_KEY,
            "left_anti",
        )
        .selectExpr("coalesce(sum(count), 0) AS row_count")
    )
    return union_with_label("check_name", checks)


def shift_time_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shift's duration and its planned and unplanned downtime, in exact seconds."""
    return compute_shift_durations(open_tables(spark, source)).select(
        "shift_log_id",
        "machine_code",
        "shift_type",
        "shift_date",
        exact_seconds("shift_us").alias("shift_duration_sec"),
        exact_seconds("planned_us").alias("planned_dt_sec"),
        exact_seconds("unplanned_us").alias("unplanned_dt_sec"),
    )


def piece_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile produced and inspected pieces per shift and product; equality is not enforced."""
    status_expr = """
        CASE WHEN total_pieces IS NULL THEN 'no_production'
             WHEN good_pieces IS NULL THEN 'uninspected'
             WHEN good_pieces + scrap_pieces = total_pieces THEN 'match'
             ELSE 'mismatch' END"""
    tables = open_tables(spark, source)
    joined = aggregate_production_runs(tables).join(
        aggregate_quality_counts(tables), SHIFT_PRODUCT_KEY, "full"
    )
    return joined.withColumn("status", F.expr(status_expr))


def duplicate_check_columns(log: Table) -> list[str]:
    """Return the columns used to detect duplicate entries in a log."""
    if log is SHIFT_LOG:
        return ["shift_date", "shift_type", "machine_code"]
    return [name for name in log.columns if name not in (log.key, "created_at")]


def double_entry_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate log rows, with the id of the first occurrence as ``first_id``.

    Shifts are matched on date, type and machine. Other rows are matched on all columns except
    their id and ``created_at``.
    """
    tables = open_tables(spark, source)

    def select_check_columns(log: Table) -> DataFrame:
        return tables[log].selectExpr(
            f"{log.key} AS row_id", *duplicate_check_columns(log)
        )

    log_rows = union_with_label(
        "log_name", {log.name: select_check_columns(log) for log in LOGS}
    )
    return find_duplicate_rows(log_rows, "row_id").select(
        "log_name", "row_id", "first_id"
    )


def late_entry_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the delay from shift end to row creation, to help size the refresh lookback window.

    A row is late after a day and very late after a week.
    """
    tables = open_tables(spark, source)
    shifts = tables[SHIFT_LOG]
    child_rows = union_with_label(
        "log_name",
        {
            log.name: tables[log].select("shift_log_id", "created_at")
            for log in CHILD_LOGS
        },
    )
    log_rows = union_by_name(
        [
            join_parents(child_rows, shifts.drop("created_at"), "shift_log_id"),
            shifts.withColumn("log_name", F.lit(SHIFT_LOG.name)),
        ]
    )
    return (
        log_rows.withColumn("delay", elapsed_micros("shift_end_time", "created_at"))
        .groupBy("log_name", "shift_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(delay IS NULL) AS undated_rows"),
            F.expr(f"count_if(delay > {DAY}) AS late_rows"),
            F.expr(f"count_if(delay > {WEEK}) AS very_late_rows"),
            F.expr(f"max(delay) / {HOUR} AS max_delay_hours"),
        )
    )
