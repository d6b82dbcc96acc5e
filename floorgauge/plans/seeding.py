"""Insert new master data into the dimensions. Existing codes are never updated."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.combine import run_concurrently, union_with_label
from floorgauge.operators.constraints import violates_any, violation_labels
from floorgauge.operators.ranking import number_rows
from floorgauge.plans.calendar import Period, resolve_period, extend_calendar
from floorgauge.plans.imports import copy_missing_tables, row_counts
from floorgauge.plans.inbox import (
    MASTER_CHECKS,
    MASTER_QUARANTINE,
    MASTER_ROUTES,
    InboxRoute,
    quarantine,
)
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DIM_PRODUCT,
    DIM_SCRAP_REASON,
    DIMENSIONS,
    MASTER_DATA,
    MASTER_INBOX,
)
from floorgauge.sources.schema import Dimension
from floorgauge.sources.tables import Source, Tables, open_tables
from floorgauge.sources.warehouse import Transaction, Warehouse


def seed_master_data(
    draft: Transaction, tables: Tables, dimensions: Sequence[Dimension] = MASTER_DATA
) -> dict[Dimension, DataFrame]:
    """Insert new codes from the master inbox and quarantine invalid entries.

    Entries for other dimensions are ignored. Returns each full dimension with an ``is_new`` flag.
    """
    copy_missing_tables(draft, tables, dimensions)
    routes = [route for route in MASTER_ROUTES if route.table in dimensions]
    inbox_df = tables[MASTER_INBOX]
    for route in MASTER_ROUTES:
        if route not in routes:
            inbox_df = inbox_df.filter(f"({route.selects}) IS NOT TRUE")

    is_invalid = violates_any(MASTER_CHECKS)
    rejected_df = (
        inbox_df.filter(is_invalid)
        .distinct()
        .withColumn("reasons", violation_labels(MASTER_CHECKS))
    )
    jobs = [
        partial(_insert_new_codes, draft, route, inbox_df.filter(~is_invalid))
        for route in routes
    ]
    jobs.append(partial(quarantine, draft, MASTER_QUARANTINE, rejected_df))
    return {
        route.table: df
        for route, df in zip(routes, run_concurrently(draft.spark, jobs))
    }


def _insert_new_codes(
    draft: Transaction, route: InboxRoute, valid: DataFrame
) -> DataFrame:
    """Insert new codes with surrogate keys, keeping the entry with the lowest id for each code."""
    dimension = route.table
    row_struct = F.struct(
        *(value.alias(name) for name, value in route.values().items())
    )
    new_codes_df = (
        valid.filter(route.selects)
        .groupBy("code")
        .agg(F.min_by(row_struct, "entry_id").alias("offer"))
        .join(
            draft.read(dimension).selectExpr(f"{dimension.code} AS code"),
            "code",
            "left_anti",
        )
        .select("offer.*")
    )
    max_key = draft.highest_key(dimension)
    keyed_df, row_count = number_rows(
        new_codes_df.orderBy(dimension.code), dimension.key, after=max_key
    )
    if row_count:
        draft.append(dimension, keyed_df)
    draft.note_highest_key(dimension, max_key + row_count)
    return draft.read(dimension).withColumn("is_new", F.col(dimension.key) > max_key)


def seed_all(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Seed the calendar and the four master dimensions in one transaction; return row counts."""
    tables = open_tables(spark, source)
    with Warehouse(spark, target).update() as txn:
        jobs = [
            partial(seed_master_data, txn, tables),
            partial(extend_calendar, txn, resolve_period(spark, tables, period)),
        ]
        run_concurrently(spark, jobs)
    return row_counts(txn, DIMENSIONS)


def _seed_dimensions(
    spark: SparkSession, source: Source, target: str | None, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    with Warehouse(spark, target).update() as txn:
        return seed_master_data(txn, open_tables(spark, source), dimensions)


def dim_machine_seed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new machines as active and return the full dimension."""
    return _seed_dimensions(spark, source, target, DIM_MACHINE)[DIM_MACHINE]


def dim_product_seed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new products with their standards and return the full dimension."""
    return _seed_dimensions(spark, source, target, DIM_PRODUCT)[DIM_PRODUCT]


def dim_reasons_seed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new downtime and scrap reasons and return the union of both dimensions."""
    seeded_dfs = _seed_dimensions(
        spark, source, target, DIM_DOWNTIME_REASON, DIM_SCRAP_REASON
    )

    def standardize_columns(dimension: Dimension) -> DataFrame:
        column_mapping = zip(dimension.columns, ["reason_key", "code", "display_name"])
        return seeded_dfs[dimension].withColumnsRenamed(dict(column_mapping))

    return union_with_label(
        "dim_name",
        {
            "downtime_reason": standardize_columns(DIM_DOWNTIME_REASON),
            "scrap_reason": standardize_columns(DIM_SCRAP_REASON),
        },
    )
