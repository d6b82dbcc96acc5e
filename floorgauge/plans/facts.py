"""Transformations that build the OEE, downtime and scrap facts from the logs.

Rows whose codes do not exactly match a dimension are dropped. Facts use the shift date, even for
events after midnight. Durations use wider types here than in the stored tables, so reports never
lose a value to overflow. Ratios are also provided in basis points, and minutes in hundredths.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions import ratios
from floorgauge.functions.decimals import from_units
from floorgauge.functions.ratios import RATIOS, BASIS_POINT_SCALE
from floorgauge.functions.times import centiminutes, date_key, rounded_seconds
from floorgauge.operators.selection import find_missing_ids
from floorgauge.operators.sizing import join_parents, estimate_task_count
from floorgauge.plans.calendar import calendar_days, logged_period
from floorgauge.plans.lookups import with_dimension_key
from floorgauge.plans.summaries import (
    SHIFT_PRODUCT_KEY,
    union_piece_entries,
    piece_sum_exprs,
    compute_shift_durations,
    aggregate_stops_by_shift,
    get_stop_durations,
)
from floorgauge.sources.model import (
    DIM_DATE,
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DIM_PRODUCT,
    DIM_SCRAP_REASON,
    DOWNTIME_EVENTS,
    FACT_DOWNTIME,
    FACT_OEE,
    FACT_SCRAP,
    QUALITY_LOG,
    SHIFT_LOG,
    SHIFT_OEE,
)
from floorgauge.sources.schema import Table
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables, open_tables

_DURATION_COLUMNS = {
    "planned_production_time_sec": "production_us",
    "operating_time_sec": "operating_us",
    "planned_downtime_sec": "planned_us",
    "unplanned_downtime_sec": "unplanned_us",
}

# Reports sum integers rather than decimals. These expressions derive them from the stored facts.
_INTEGER_MEASURES = {
    FACT_OEE: {f"{name}_bp": f"{name}_pct * {BASIS_POINT_SCALE}" for name in RATIOS},
    FACT_DOWNTIME: {"centiminutes": "downtime_duration_min * 100"},
}


def product_lookup(tables: Tables) -> DataFrame:
    """Return each product's code, key and ``standard_cycle``."""
    cycle_expr = "ideal_cycle_time_sec AS standard_cycle"
    return tables[DIM_PRODUCT].selectExpr("product_code", "product_key", cycle_expr)


def keyed_shifts(tables: Tables) -> DataFrame:
    """Return the shifts of known machines, with ``machine_key`` and ``date_key`` added."""
    shifts_df = with_dimension_key(tables[SHIFT_LOG], tables, DIM_MACHINE)
    return shifts_df.withColumn("date_key", date_key("shift_date"))


def oee_rows(tables: Tables) -> DataFrame:
    """Compute durations, piece counts and the four ratios for each shift and product with a run.

    Caveats:

    - Each product gets the full shift's durations, lowering performance in multi-product shifts.
    - Cycle time is the maximum across runs and applies per piece. A per-stroke standard
      overstates performance, which the cap of 1 can mask.
    - An uninspected run has quality 0, and therefore OEE 0.
    - A shift without a run has no row, so a full outage does not lower averages.
    """
    return oee_from_totals(
        tables, get_stop_durations(tables), union_piece_entries(tables)
    )


def oee_from_totals(
    tables: Tables, stops_df: DataFrame, pieces_df: DataFrame
) -> DataFrame:
    """Compute ``oee_rows`` from the output of ``get_stop_durations`` and ``union_piece_entries``.

    Both inputs may be partially aggregated.
    """
    # Look up machines first, so shifts, stops and pieces are co-partitioned for the joins.
    shifts_df = compute_shift_durations(
        tables, aggregate_stops_by_shift(stops_df), keyed_shifts(tables)
    )
    production_df = (
        pieces_df.groupBy(*SHIFT_PRODUCT_KEY).agg(*piece_sum_exprs()).filter("runs > 0")
    )
    df = production_df.join(product_lookup(tables), "product_code").join(
        shifts_df, "shift_log_id"
    )
    return with_measures(df).selectExpr(
        *SHIFT_OEE.columns, *(f"{name}_bp" for name in RATIOS)
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add the OEE measures to rows containing shift durations and per-product piece counts."""
    basis_points = {
        "availability_bp": ratios.availability("operating_us", "production_us"),
        "performance_bp": ratios.performance("net_us", "operating_us"),
        "quality_bp": ratios.quality("good_pieces", "scrap_pieces"),
        "oee_bp": ratios.oee("net_us", "production_us", "good_pieces", "scrap_pieces"),
    }
    seconds = {
        name: rounded_seconds(micros) for name, micros in _DURATION_COLUMNS.items()
    }
    return (
        df.withColumns(
            {
                "ideal_cycle_time_sec": F.coalesce(
                    "ideal_cycle_time_sec", "standard_cycle"
                ),
                "good_pieces": F.zeroifnull("good_pieces"),
                "scrap_pieces": F.zeroifnull("scrap_pieces"),
                "production_us": F.expr("shift_us - planned_us"),
                "operating_us": F.expr(
                    "greatest(0, shift_us - planned_us - unplanned_us)"
                ),
            }
        )
        .withColumn(
            "net_us",
            ratios.net_time("total_pieces", "ideal_cycle_time_sec", "operating_us"),
        )
        .withColumns(basis_points)
        .withColumns(
            seconds
            | {f"{name}_pct": ratios.as_fraction(f"{name}_bp") for name in RATIOS}
        )
    )


def downtime_rows(tables: Tables, streamed: bool = False) -> DataFrame:
    """Return stops with a positive duration, in minutes, keeping their ID and planned flag."""
    return (
        _with_shift(_stop_events(tables), tables, streamed)
        .withColumn(
            "downtime_duration_min",
            from_units("centiminutes", "0.01", "DECIMAL(16, 2)"),
        )
        .selectExpr(*FACT_DOWNTIME.columns, "centiminutes", "shift_log_id")
    )


def scrap_rows(tables: Tables, streamed: bool = False) -> DataFrame:
    """Return quality log entries with scrap of a known defect type, keeping their source ID."""
    scrap_df = _with_shift(_scrap_events(tables), tables, streamed)
    return scrap_df.selectExpr(*FACT_SCRAP.columns, "shift_log_id")


def _with_shift(events_df: DataFrame, tables: Tables, streamed: bool) -> DataFrame:
    """Join events to shifts. ``streamed`` uses a hash join, leaving memory for a later sort."""
    shifts_df = keyed_shifts(tables)
    if streamed:
        return join_parents(
            events_df, shifts_df, "shift_log_id", estimate_task_count(tables[SHIFT_LOG])
        )
    return events_df.join(shifts_df, "shift_log_id")


def _stop_events(tables: Tables) -> DataFrame:
    renames = {
        "downtime_event_id": "downtime_fact_id",
        "downtime_reason_code": "reason_code",
    }
    stops_df = (
        get_stop_durations(tables).filter("stop_us > 0").withColumnsRenamed(renames)
    )
    stops_df = with_dimension_key(stops_df, tables, DIM_DOWNTIME_REASON)
    return stops_df.withColumn("centiminutes", centiminutes("stop_us"))


def _scrap_events(tables: Tables) -> DataFrame:
    scrap_df = tables[QUALITY_LOG].filter("scrap_pieces > 0")
    scrap_df = with_dimension_key(
        with_dimension_key(scrap_df, tables, DIM_SCRAP_REASON), tables, DIM_PRODUCT
    )
    return scrap_df.withColumnRenamed("quality_log_id", "scrap_fact_id")


def open_events(spark: SparkSession, source: Source) -> Tables:
    """Open a source with the two event facts, for reports that need no date, shift or machine.

    Events derived from the logs skip the full join to shifts, avoiding a shuffle. An anti join is
    enough to drop the few whose shift is missing or references an unknown machine.
    """
    tables = open_tables(spark, source)

    def derive_fact(
        log: Table, build_events: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        unmatched_ids_df = materialize(
            find_missing_ids(tables[log], keyed_shifts(tables), SHIFT_LOG.key)
        )
        return (
            build_events(tables)
            .dropna(subset=SHIFT_LOG.key)
            .join(unmatched_ids_df, SHIFT_LOG.key, "left_anti")
        )

    views = {
        FACT_DOWNTIME: partial(derive_fact, DOWNTIME_EVENTS, _stop_events),
        FACT_SCRAP: partial(derive_fact, QUALITY_LOG, _scrap_events),
    }
    fallback_views = {fact: view for fact, view in views.items() if fact not in tables}
    return open_star(spark, tables.with_views(fallback_views))


def open_star(spark: SparkSession, source: Source) -> Tables:
    """Open a source with its stored facts and date dimension, falling back to views of its logs."""
    tables = open_tables(spark, source)
    views = {
        FACT_OEE: partial(oee_rows, tables),
        FACT_DOWNTIME: partial(downtime_rows, tables),
        FACT_SCRAP: partial(scrap_rows, tables),
        DIM_DATE: lambda: calendar_days(logged_period(tables)),
    }
    views = {table: view for table, view in views.items() if table not in tables}
    stored_views = {
        fact: partial(_with_integer_measures, tables, fact)
        for fact in _INTEGER_MEASURES
    }
    return tables.with_views(stored_views | views)


def _with_integer_measures(tables: Tables, fact: Table) -> DataFrame:
    df = tables[fact]
    missing_measures = {
        name: sql
        for name, sql in _INTEGER_MEASURES[fact].items()
        if name not in df.columns
    }
    return df.selectExpr(
        "*",
        *(f"CAST({sql} AS BIGINT) {name}" for name, sql in missing_measures.items()),
    )


def oee_transform(spark: SparkSession, source: Source) -> DataFrame:
    """Return availability, performance, quality and OEE per shift and product; see ``oee_rows``."""
    return SHIFT_OEE.conform(oee_rows(open_tables(spark, source)))


def fact_downtime_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the downtime fact as a refresh would write it, without its primary key."""
    return FACT_DOWNTIME.conform(downtime_rows(open_tables(spark, source))).drop(
        FACT_DOWNTIME.key
    )


def fact_scrap_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scrap fact as a refresh would write it, without its primary key."""
    return FACT_SCRAP.conform(scrap_rows(open_tables(spark, source))).drop(
        FACT_SCRAP.key
    )
