"""Refresh stored facts incrementally by recomputing only the affected shifts.

A shift is affected by a new log row, by a code added to or removed from a dimension, or by its own
deletion. Unlike the facts of a full refresh, these have a row for every logged shift and always
match a recomputation from the current logs.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.combine import (
    run_concurrently,
    union_by_name,
    union_with_label,
)
from floorgauge.operators.selection import KeySelection, find_missing_ids
from floorgauge.plans.facts import downtime_rows, oee_rows, scrap_rows
from floorgauge.plans.history import logs_since
from floorgauge.sources.model import (
    CODED_COLUMNS,
    DIM_MACHINE,
    DIM_PRODUCT,
    FACT_DOWNTIME,
    FACT_SCRAP,
    LOGS,
    MASTER_DATA,
    SHIFT_LOG,
    SHIFT_OEE,
)
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import Dimension, Table, unconstrained_fields
from floorgauge.sources.scratch import materialize, scratch_scope
from floorgauge.sources.tables import Source, Tables, open_tables
from floorgauge.sources.warehouse import Transaction, Warehouse


def _build_shift_keyed_table(name: str, fact: Table) -> UpsertTable:
    return UpsertTable(
        Table(name, (*fact.fields, SHIFT_LOG.fields[0])), SHIFT_LOG.key, fact.key
    )


CURRENT_OEE = UpsertTable(SHIFT_OEE, SHIFT_LOG.key, DIM_PRODUCT.key)
CURRENT_STOPS = _build_shift_keyed_table("shift_stops", FACT_DOWNTIME)
CURRENT_SCRAP = _build_shift_keyed_table("shift_scrap", FACT_SCRAP)
_ROW_BUILDERS = {
    CURRENT_OEE: oee_rows,
    CURRENT_STOPS: downtime_rows,
    CURRENT_SCRAP: scrap_rows,
}

# The dimension codes and keys used to compute the stored facts.
_KNOWN_CODES = Table(
    "known_codes", unconstrained_fields(dimension="string", code="string", key="bigint")
)
# Key of the watermark, in Unix seconds. All log rows created before it have been processed.
_WATERMARK_KEY = "shift_oee_complete_until"


def catch_up_oee(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply all changes since the last run to the stored OEE fact and return the changed rows.

    The source must contain every row created before ``as_of`` (default: now), which becomes the
    next run's watermark. Rows without a creation time are reprocessed on every run. If
    ``restate_facts`` has stored the event facts in ``target``, they are updated too.
    """
    as_of = as_of or datetime.now(timezone.utc)
    new_logs = tables = open_tables(spark, source)
    with Warehouse(spark, target).update() as txn:
        if _WATERMARK_KEY in txn.marks:
            watermark = datetime.fromtimestamp(txn.marks[_WATERMARK_KEY], timezone.utc)
            new_logs = logs_since(tables, watermark)
        changes = _update(txn, tables, bool(CURRENT_STOPS.revisions(txn)), new_logs)
        txn.marks[_WATERMARK_KEY] = int(as_of.timestamp())
    previous_oee = F.col("previous.oee_pct").alias("previous_oee_pct")
    return changes[CURRENT_OEE].select(*SHIFT_OEE.columns, "change_type", previous_oee)


def restate_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Restate all three facts for late-arriving master data and voids; return their row counts.

    Rows whose codes now resolve are backfilled regardless of age, and rows of deleted shifts are
    removed. The first run does a full load. New log rows are handled by ``catch_up_oee``.
    """
    with Warehouse(spark, target).update() as txn, scratch_scope():
        _update(txn, open_tables(spark, source), event_facts=True)
    counts = {
        f.table.name: f.read(txn).selectExpr("count(*) AS row_count")
        for f in _ROW_BUILDERS
    }
    return union_with_label("table_name", counts)


def merge_shifts(
    txn: Transaction,
    fact: UpsertTable,
    affected_shifts: KeySelection,
    updates_df: DataFrame,
) -> DataFrame:
    """Replace the affected shifts' rows with ``updates_df``, writing only the rows that differ.

    Returns those rows with a ``change_type`` (added, restated or removed) and the ``previous`` row.
    """

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*fact.key, F.struct(*fact.table.columns).alias(name))

    change_type = """CASE WHEN previous IS NULL THEN 'added' WHEN present IS NULL THEN 'removed'
                     ELSE 'restated' END AS change_type"""
    changes_df = materialize(
        to_keyed_struct(fact.table.conform(updates_df), "present")
        .join(
            to_keyed_struct(fact.read(txn, affected_shifts), "previous"),
            fact.key,
            "full",
        )
        .filter("present IS DISTINCT FROM previous")
        .selectExpr("coalesce(present, previous) AS row", change_type, "previous")
        .select("row.*", "change_type", "previous")
    )
    if not changes_df.isEmpty():
        upserts_df, outdated_df = (
            changes_df.filter(f"change_type != '{x}'") for x in ("removed", "added")
        )
        fact.revise(txn, upserts_df, outdated=outdated_df)
    return changes_df


def _update(
    txn: Transaction, tables: Tables, event_facts: bool, new_logs: Tables | None = None
) -> dict[UpsertTable, DataFrame]:
    facts = list(_ROW_BUILDERS) if event_facts else [CURRENT_OEE]
    dimensions = MASTER_DATA if event_facts else (DIM_MACHINE, DIM_PRODUCT)
    existing_facts = [fact for fact in facts if fact.revisions(txn)]
    changed_codes_df = _update_known_codes(txn, tables, dimensions)
    if existing_facts:
        existing_ids_df = union_by_name(
            fact.read(txn).select(SHIFT_LOG.key) for fact in existing_facts
        )
        change_dfs = [
            find_missing_ids(existing_ids_df, tables[SHIFT_LOG], SHIFT_LOG.key),
            *_find_rows_with_codes(tables, materialize(changed_codes_df)),
            *(new_logs[log] for log in LOGS if new_logs is not None),
        ]
        affected_shifts = KeySelection(
            union_by_name(df.select(SHIFT_LOG.key) for df in change_dfs), SHIFT_LOG.key
        )

    def update_fact(fact: UpsertTable) -> DataFrame:
        build_rows = _ROW_BUILDERS[fact]
        if fact in existing_facts:
            return merge_shifts(
                txn,
                fact,
                affected_shifts,
                build_rows(tables.map_logs(affected_shifts.pick)),
            )
        fact.revise(txn, build_rows(tables))
        null_previous = f"CAST(NULL AS STRUCT<{fact.table.ddl}>) AS previous"
        return fact.read(txn).selectExpr("*", "'added' AS change_type", null_previous)

    return dict(
        zip(
            facts,
            run_concurrently(txn.spark, [partial(update_fact, fact) for fact in facts]),
        )
    )


def _update_known_codes(
    txn: Transaction, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Store the current codes and return those that were added, removed or assigned a new key."""
    codes = {
        d.name: tables[d].selectExpr(f"{d.code} code", f"{d.key} key")
        for d in dimensions
    }
    previous_df = txn.read(_KNOWN_CODES)
    current_df = txn.replace(_KNOWN_CODES, union_with_label("dimension", codes))
    return (
        previous_df.union(current_df)
        .groupBy(*_KNOWN_CODES.columns)
        .count()
        .filter("count = 1")
    )


def _find_rows_with_codes(tables: Tables, codes_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the log rows that reference the given codes, skipping logs that cannot contain them."""
    changed_dimensions = {
        row.dimension for row in codes_df.select("dimension").distinct().collect()
    }
    for log, column, dimension in CODED_COLUMNS:
        if dimension.name in changed_dimensions:
            dim_codes_df = codes_df.filter(
                F.col("dimension") == dimension.name
            ).selectExpr(f"code AS {column}")
            yield tables[log].join(dim_codes_df, column, "left_semi")
