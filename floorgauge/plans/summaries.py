"""Shift-level aggregates used by the facts, audits and reports.

Each log is aggregated before it is joined to another. This avoids join fan-out and reduces shuffle
volume for shifts with very many entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import elapsed_micros, exact_seconds
from floorgauge.operators.combine import union_by_name
from floorgauge.sources.model import (
    BREAKDOWN,
    DIM_DOWNTIME_REASON,
    DOWNTIME_EVENTS,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.tables import Source, Tables, open_tables

SHIFT_PRODUCT_KEY = ["shift_log_id", "product_code"]


def get_stop_durations(tables: Tables) -> DataFrame:
    """Return all stops with their duration in microseconds as ``stop_us``."""
    return tables[DOWNTIME_EVENTS].withColumn(
        "stop_us", elapsed_micros("start_time", "end_time")
    )


def get_stop_intervals(tables: Tables) -> DataFrame:
    """Return stops of positive duration, with ``start`` and ``end`` in Unix microseconds."""
    bounds = {"start": F.unix_micros("start_time"), "end": F.unix_micros("end_time")}
    return get_stop_durations(tables).filter("stop_us > 0").withColumns(bounds)


def classify_stops(tables: Tables) -> DataFrame:
    """Return stops with their duration and reason ``category`` (null for an unknown code).

    ``is_failure`` flags unplanned breakdowns with a positive duration.
    """
    reasons = tables[DIM_DOWNTIME_REASON].selectExpr(
        "reason_code downtime_reason_code", "category"
    )
    is_failure = F.expr(
        f"category <=> '{BREAKDOWN}' AND NOT is_planned AND stop_us > 0"
    )
    stops = get_stop_durations(tables).join(reasons, "downtime_reason_code", "left")
    return stops.withColumn("is_failure", is_failure)


def aggregate_stops_by_shift(stops: DataFrame, **extra_measures: str) -> DataFrame:
    """Sum planned and unplanned microseconds, and the SQL ``extra_measures``, per shift.

    Each stop counts in full under its own ``is_planned`` flag: overlaps are double-counted and
    stops are not clipped to the shift.
    """
    measures = {
        "planned_us": "IF(is_planned, stop_us, 0)",
        "unplanned_us": "IF(is_planned, 0, stop_us)",
        **extra_measures,
    }
    sum_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    return stops.groupBy("shift_log_id").agg(*sum_exprs)


def compute_shift_durations(
    tables: Tables, totals: DataFrame | None = None, shifts: DataFrame | None = None
) -> DataFrame:
    """Return each shift with its duration ``shift_us`` and stop totals (0 if it has no stops)."""
    totals = (
        aggregate_stops_by_shift(get_stop_durations(tables))
        if totals is None
        else totals
    )
    shifts = tables[SHIFT_LOG] if shifts is None else shifts
    measures = {
        name: F.zeroifnull(name) for name in totals.columns if name != "shift_log_id"
    }
    measures["shift_us"] = elapsed_micros("shift_start_time", "shift_end_time")
    return shifts.join(totals, "shift_log_id", "left").withColumns(measures)


def union_piece_entries(tables: Tables) -> DataFrame:
    """Union production runs and quality counts so a single aggregation can replace a join."""
    runs = tables[PRODUCTION_LOG].selectExpr(
        *SHIFT_PRODUCT_KEY,
        "1L AS runs",
        "ideal_cycle_time_sec",
        "total_strokes",
        "CAST(total_strokes AS BIGINT) * cavities AS total_pieces",
    )
    quality_columns = ["good_pieces", "scrap_pieces", "scrap_reason_code"]
    return union_by_name(
        [runs, tables[QUALITY_LOG].select(*SHIFT_PRODUCT_KEY, *quality_columns)]
    )


def piece_sum_exprs() -> list[Column]:
    """Return aggregates for ``union_piece_entries`` rows or subtotals, keeping column names."""
    additive_columns = (
        "runs",
        "total_strokes",
        "total_pieces",
        "good_pieces",
        "scrap_pieces",
    )
    max_cycle_time = F.expr("max(ideal_cycle_time_sec) AS ideal_cycle_time_sec")
    return [
        max_cycle_time,
        *(F.expr(f"sum({name}) AS {name}") for name in additive_columns),
    ]


def aggregate_production_runs(tables: Tables) -> DataFrame:
    """Aggregate runs by shift and product, counting pieces with each run's own cavity count."""
    return (
        tables[PRODUCTION_LOG]
        .groupBy(*SHIFT_PRODUCT_KEY)
        .agg(
            F.expr("max(ideal_cycle_time_sec) AS ideal_cycle_time_sec"),
            F.expr("max(cavities) AS cavities"),
            F.expr("sum(total_strokes) AS total_strokes"),
            F.expr("sum(CAST(total_strokes AS BIGINT) * cavities) AS total_pieces"),
        )
    )


def aggregate_quality_counts(tables: Tables) -> DataFrame:
    """Sum good and scrap pieces by shift and product."""
    sum_exprs = (F.sum(name).alias(name) for name in ("good_pieces", "scrap_pieces"))
    return tables[QUALITY_LOG].groupBy(*SHIFT_PRODUCT_KEY).agg(*sum_exprs)


def downtime_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return planned and unplanned downtime in seconds for each shift that has stops."""
    return aggregate_stops_by_shift(
        get_stop_durations(open_tables(spark, source))
    ).select(
        "shift_log_id",
        exact_seconds("planned_us").alias("planned_downtime_sec"),
        exact_seconds("unplanned_us").alias("unplanned_downtime_sec"),
    )


def production_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return total strokes and pieces, and max cycle time and cavities, per shift and product."""
    return aggregate_production_runs(open_tables(spark, source))


def quality_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return good and scrap pieces per shift and product, across all defect types."""
    return aggregate_quality_counts(open_tables(spark, source))
