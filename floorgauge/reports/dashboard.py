"""Metrics for a dashboard with plant, month and machine slicers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.ratios import RATIOS, mean_fraction
from floorgauge.functions.times import key_to_month, month_label
from floorgauge.operators.combine import union_by_name
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.reports.causes import aggregate_scrap_pieces, unplanned_minutes
from floorgauge.reports.means import oee_mean_exprs, merged_total_exprs, oee_total_exprs
from floorgauge.reports.monthly import aggregate_monthly_totals
from floorgauge.reports.slices import open_slice
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DIM_SCRAP_REASON,
    FACT_OEE,
    MACHINE_TIERS,
)
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.tables import Source, open_tables
from floorgauge.sources.warehouse import Warehouse

DASHBOARD_FIGURES = Table(
    "dashboard_figures",
    unconstrained_fields(
        plant_name="string",
        month_key="int",
        machine_code="string",
        fact_rows="bigint",
        **{f"avg_{ratio}": "double" for ratio in RATIOS},
        unplanned_minutes="decimal(20,2)",
        scrap_pieces="bigint",
    ),
)


def dashboard_visuals(
    spark: SparkSession,
    source: Source,
    plants: Sequence[str] | None = None,
    months: Sequence[int] | None = None,
    machines: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Return each visual's labels and values for the given filters, scanning each fact once."""
    star = open_slice(spark, source, plants, months, machines)

    monthly = (
        star[FACT_OEE]
        .groupBy("machine_key", key_to_month().alias("month_key"))
        .agg(*oee_total_exprs())
    )
    stack_rows = [f"'card', '{ratio}', {ratio}_sum" for ratio in RATIOS]
    stack_rows += ["'trend', month_year, oee_sum", "'machine', machine_code, oee_sum"]
    effectiveness = (
        with_dimension_code(monthly, star, DIM_MACHINE)
        .withColumn("month_year", month_label())
        .selectExpr(
            "fact_rows",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) (visual, label, total)",
        )
        .groupBy("visual", "label")
        .agg(mean_fraction("sum(total)", "sum(fact_rows)").alias("value"))
    )
    downtime = (
        with_dimension_code(
            unplanned_minutes(star, "reason_key"), star, DIM_DOWNTIME_REASON, "category"
        )
        .groupBy(F.lit("downtime").alias("visual"), F.col("category").alias("label"))
        .agg(F.sum("minutes").cast("double").alias("value"))
    )
    scrap = with_dimension_code(
        aggregate_scrap_pieces(star, "scrap_reason_key"), star, DIM_SCRAP_REASON
    ).selectExpr(
        "'scrap' AS visual",
        "scrap_reason_code AS label",
        "CAST(scrap_pieces AS DOUBLE) AS value",
    )
    return union_by_name([effectiveness, downtime, scrap])


def dashboard_slice(
    spark: SparkSession,
    source: Source,
    plants: Sequence[str] | None = None,
    months: Sequence[int] | None = (202602, 202603),
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Return dashboard visuals for ``machines``, defaulting to all machines ever rated "watch"."""
    tables = open_tables(spark, source)
    machine_filter = (
        tables[MACHINE_TIERS].filter("tier = 'watch'") if machines is None else machines
    )
    return dashboard_visuals(spark, tables, plants, months, machine_filter)


def dashboard_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Precompute and store the KPIs for every slicer combination; null means "all".

    Each fact is pre-aggregated by machine and month to keep the cube's input small.
    """
    tables = open_tables(spark, source)
    fact_measures = ["fact_rows", "event_centiminutes", "event_scrap"]
    monthly = aggregate_monthly_totals(spark, tables).dropna(
        how="all", subset=fact_measures
    )
    slicers = ["plant_name", "month_key", "machine_code"]
    metrics = (
        with_dimension_code(monthly, tables, DIM_MACHINE, "plant_name")
        .cube(*slicers)
        .agg(
            *merged_total_exprs(),
            F.expr("coalesce(sum(event_centiminutes), 0) * 0.01 AS unplanned_minutes"),
            F.expr("coalesce(sum(event_scrap), 0) AS scrap_pieces"),
        )
        .select(*slicers, *oee_mean_exprs(), "unplanned_minutes", "scrap_pieces")
    )
    with Warehouse(spark, target).update() as txn:
        return txn.replace(DASHBOARD_FIGURES, metrics)
