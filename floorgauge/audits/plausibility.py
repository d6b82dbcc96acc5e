"""Find log rows that pass all constraints but conflict with other rows, for manual correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import elapsed_micros, exact_seconds
from floorgauge.operators.ordered import with_running_aggregates, max_before
from floorgauge.plans.summaries import SHIFT_PRODUCT_KEY, get_stop_durations
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, open_tables


def orphan_quality_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List quality rows with no production run for their shift and product; OEE ignores them.

    If the shift ran exactly one product, it is returned as ``suggested_product``.
    """
    tables = open_tables(spark, source)
    production_keys = materialize(
        tables[PRODUCTION_LOG].select(*SHIFT_PRODUCT_KEY).distinct()
    )
    single_product_shifts = materialize(
        production_keys.groupBy("shift_log_id")
        .agg(
            F.count("*").alias("products"),
            F.min("product_code").alias("suggested_product"),
        )
        .filter("products = 1")
    )
    return (
        tables[QUALITY_LOG]
        .join(production_keys, SHIFT_PRODUCT_KEY, "left_anti")
        .join(single_product_shifts, "shift_log_id", "left")
        .select(
            "quality_log_id",
            *SHIFT_PRODUCT_KEY,
            "good_pieces",
            "scrap_pieces",
            "suggested_product"
        )
    )


def overlapping_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """List shifts that overlap an earlier shift on the same machine, which double-counts time.

    ``earlier_shift_id`` identifies the earlier shift with the latest end time.
    """
    latest_prior_shift = max_before(F.struct("shift_end_time", "shift_log_id"))
    shifts = with_running_aggregates(
        open_tables(spark, source)[SHIFT_LOG].drop("operator_id", "created_at"),
        ["machine_code"],
        ["shift_start_time", "shift_log_id"],
        {"earlier": latest_prior_shift},
    )
    overlap_us = elapsed_micros(
        "shift_start_time", "least(shift_end_time, earlier.shift_end_time)"
    )
    return (
        shifts.filter("shift_start_time < earlier.shift_end_time")
        .withColumn("overlap_us", overlap_us)
        .select(
            "shift_log_id",
            "machine_code",
            "shift_date",
            F.col("earlier.shift_log_id").alias("earlier_shift_id"),
            exact_seconds("overlap_us").alias("overlap_sec"),
        )
    )


def doubtful_stops(spark: SparkSession, source: Source) -> DataFrame:
    """List stops that extend outside their shift or whose planned flag conflicts with the reason.

    OEE uses a stop's full duration and its own ``is_planned`` flag, so either error distorts
    availability.
    """
    tables = open_tables(spark, source)
    reasons = tables[DIM_DOWNTIME_REASON].selectExpr(
        "reason_code AS downtime_reason_code", "is_planned AS usually_planned"
    )
    in_shift_us = elapsed_micros(
        "greatest(start_time, shift_start_time)", "least(end_time, shift_end_time)"
    )
    return (
        get_stop_durations(tables)
        .join(reasons, "downtime_reason_code", "left")
        .join(tables[SHIFT_LOG], "shift_log_id")
        .withColumn("inside_us", in_shift_us)
        .select(
            "downtime_event_id",
            "shift_log_id",
            "downtime_reason_code",
            exact_seconds("stop_us - greatest(0, inside_us)").alias(
                "outside_shift_sec"
            ),
            F.expr("(is_planned != usually_planned) IS TRUE AS contradicts_reason"),
        )
        .filter("outside_shift_sec > 0 OR contradicts_reason")
    )
