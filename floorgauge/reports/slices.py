"""Plant, month and machine filters applied consistently to all three fact tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.plans.facts import open_star
from floorgauge.sources.model import DIM_MACHINE, FACTS, SHIFT_LOG
from floorgauge.sources.schema import Table
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables, open_tables


def open_slice(
    spark: SparkSession,
    source: Source,
    plants: Sequence[str] | None = None,
    months: Sequence[int] | None = None,
    machines: Sequence[str] | DataFrame | None = None,
) -> Tables:
    """Return a source with filtered fact tables, for use with any fact-based report.

    Filters left as None are not applied. Months are yyyymm integers. Pass machine codes as a
    list or, for large sets, as the ``machine_code`` column of a DataFrame.
    """
    tables = open_tables(spark, source)
    if plants is None and months is None and machines is None:
        return open_star(spark, tables)

    selected_df = tables[DIM_MACHINE]
    if plants is not None:
        selected_df = selected_df.filter(F.col("plant_name").isin(list(plants)))
    if isinstance(machines, DataFrame):
        selected_df = selected_df.join(
            machines.select("machine_code").distinct(), "machine_code", "semi"
        )
    elif machines is not None:
        selected_df = selected_df.filter(F.col("machine_code").isin(list(machines)))
    selected_df = materialize(selected_df.select("machine_key", "machine_code"))

    fact_views = {
        fact: partial(_filter_stored_fact, tables, fact, selected_df, months)
        for fact in FACTS
        if fact in tables
    }
    if len(fact_views) < len(FACTS) and SHIFT_LOG in tables:
        tables = _filter_logs(tables, selected_df, months)
    return open_star(spark, tables.with_views(fact_views))


def _filter_stored_fact(
    tables: Tables, fact: Table, machines: DataFrame, months: Sequence[int] | None
) -> DataFrame:
    df = tables[fact]
    if months is not None:
        # Range predicates on the stored column are pushed down, so Parquet skips other months.
        predicates = (
            f"date_key BETWEEN {month:d}01 AND {month:d}31" for month in months
        )
        df = df.filter(" OR ".join(predicates) or "false")
    return df.join(machines, "machine_key", "left_semi")


def _filter_logs(
    tables: Tables, machines: DataFrame, months: Sequence[int] | None
) -> Tables:
    """Filter shifts before deriving facts. IDs increase over time, so their range prunes scans."""
    shifts_df = tables[SHIFT_LOG]
    if months is not None:
        month_starts = (f"try_to_date('{month:06d}01', 'yyyyMMdd')" for month in months)
        predicates = (
            f"shift_date BETWEEN {start} AND last_day({start})"
            for start in month_starts
        )
        shifts_df = shifts_df.filter(" OR ".join(predicates) or "false")
    shifts_df = materialize(shifts_df.join(machines, "machine_code", "left_semi"))
    min_id, max_id = shifts_df.agg(F.min("shift_log_id"), F.max("shift_log_id")).first()
    in_range = F.col("shift_log_id").between(min_id, max_id)
    return tables.map_logs(lambda df: df.filter(in_range)).with_views(
        {SHIFT_LOG: shifts_df}
    )
