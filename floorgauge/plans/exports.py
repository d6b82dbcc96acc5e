"""Denormalized fact table exports for reporting tools that do not support joins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorgauge.operators.combine import run_concurrently
from floorgauge.plans.facts import open_star
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_PRODUCT,
    DIM_SCRAP_REASON,
    FACT_DOWNTIME,
    FACT_OEE,
    FACT_SCRAP,
    SHIFT_OEE,
)
from floorgauge.sources.schema import Field, Table
from floorgauge.sources.tables import Source, Tables
from floorgauge.sources.warehouse import Warehouse

# Aliases for dimension attributes that would collide with a fact or product column.
_COLUMN_RENAMES = {
    DIM_PRODUCT: {"ideal_cycle_time_sec": "standard_cycle_time_sec"},
    DIM_DOWNTIME_REASON: {
        "category": "reason_category",
        "is_planned": "reason_is_planned",
    },
    DIM_SCRAP_REASON: {"category": "scrap_reason_category"},
}


def _wide_table(name: str, fact: Table, fact_fields: tuple[Field, ...]) -> Table:
    dimension_fields = [
        Field(
            _COLUMN_RENAMES.get(dimension, {}).get(field.name, field.name),
            field.type,
            field.required,
        )
        for dimension in fact.parents
        for field in dimension.fields[1:]
    ]
    return Table(name, (*fact_fields, *dimension_fields))


WIDE_TABLES = {
    FACT_OEE: _wide_table("oee_wide", FACT_OEE, SHIFT_OEE.fields),
    FACT_DOWNTIME: _wide_table("downtime_wide", FACT_DOWNTIME, FACT_DOWNTIME.fields),
    FACT_SCRAP: _wide_table("scrap_wide", FACT_SCRAP, FACT_SCRAP.fields),
}


def denormalize(tables: Tables, fact: Table) -> DataFrame:
    """Left join a fact table to all of its dimensions, preserving its row count."""
    df = tables[fact]
    for dimension in fact.parents:
        dimension_df = tables[dimension].withColumnsRenamed(
            _COLUMN_RENAMES.get(dimension, {})
        )
        df = df.join(dimension_df, dimension.key, "left")
    return df


def star_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the three facts as wide tables and return the main columns of the OEE table."""
    tables = open_star(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.update() as draft:
        run_concurrently(
            spark,
            [
                partial(draft.replace, wide, denormalize(tables, fact))
                for fact, wide in WIDE_TABLES.items()
            ],
        )
    oee_wide_df = warehouse.snapshot().read(WIDE_TABLES[FACT_OEE])
    return oee_wide_df.select(
        "shift_log_id",
        "product_code",
        "full_date",
        "month_year",
        "week_of_year",
        "is_weekend",
        "shift_type",
        "machine_code",
        "machine_name",
        "line_name",
        "workshop_name",
        "plant_name",
        "product_name",
        "category",
        "customer_name",
        "total_pieces",
        "availability_pct",
        "performance_pct",
        "quality_pct",
        "oee_pct",
    )
