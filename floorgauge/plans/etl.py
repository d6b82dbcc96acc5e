"""Warehouse refresh: upsert the OEE fact, overwrite the event facts, validate, and publish."""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import date_key, month_key
from floorgauge.operators.combine import run_concurrently, union_with_label
from floorgauge.operators.constraints import (
    DUPLICATE,
    UNKNOWN_KEY,
    enforce_all,
    enforce_unique,
)
from floorgauge.operators.duplicates import find_duplicate_keys
from floorgauge.operators.ranking import number_rows
from floorgauge.operators.selection import find_missing_ids, materialize_lookup
from floorgauge.plans.calendar import (
    Period,
    extend_calendar,
    fixed_period,
    logged_period,
)
from floorgauge.plans.facts import downtime_rows, oee_rows, scrap_rows
from floorgauge.sources.model import (
    DIM_DATE,
    EVENT_FACTS,
    FACT_DOWNTIME,
    FACT_OEE,
    FACT_SCRAP,
    FACTS,
    MASTER_DATA,
    OEE_GRAIN,
    SHIFT_LOG,
    SHIFT_OEE,
)
from floorgauge.sources.schema import ConstraintError, Dimension, Field, Table
from floorgauge.sources.scratch import materialize, scratch_scope
from floorgauge.sources.tables import Source, Tables, open_tables, open_snapshot_tables
from floorgauge.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

# Rows rejected by each upsert because of a duplicate grain key.
OEE_REJECTS = Table(
    "fact_oee_rejects", (*SHIFT_OEE.fields, Field("rejected_at", "timestamp"))
)

# The expression summed for each fact's control total. The cast leaves room for over 10^12 rows.
CONTROL_TOTAL_EXPRS = {
    FACT_OEE: "CAST(oee_pct AS DECIMAL(8, 4))",
    FACT_DOWNTIME: "downtime_duration_min",
    FACT_SCRAP: "scrap_pieces",
}

# Each task writes one file per month. Above this limit, a shuffle costs less than the small files.
MAX_FILES_PER_TASK = 24


def refresh_facts(
    tables: Tables,
    warehouse: Warehouse,
    facts: Sequence[Table] = FACTS,
    loaded_at: datetime | None = None,
    strict: bool = False,
    period: Period | None = None,
) -> dict[str, int]:
    """Refresh ``facts`` from the logs and return the row count of each table.

    The facts and the dimensions they reference are published atomically, and only if the written
    data passes every constraint. After any error, readers still see the previous facts.

    The date dimension is extended to cover all logged shifts. If ``period`` is given, only those
    dates are added, in a separate commit, and a fact row outside the dimension fails the refresh.
    """
    spark = warehouse.spark
    event_builders = {FACT_DOWNTIME: downtime_rows, FACT_SCRAP: scrap_rows}
    dimensions = [
        table for table in MASTER_DATA if any(table in fact.parents for fact in facts)
    ]
    if period is not None:
        with warehouse.update() as draft:
            extend_calendar(draft, fixed_period(spark, *period))
    with scratch_scope(), warehouse.update() as draft:
        jobs = [
            partial(_merge_dimension, draft, table, tables[table])
            for table in dimensions
        ]
        if period is None:
            jobs.append(partial(extend_calendar, draft, logged_period(tables)))
        run_concurrently(spark, jobs)
        dimension_dfs = {table: draft.read(table) for table in dimensions}
        tables = tables.with_views(dimension_dfs)
        enforce_unique(dimension_dfs)
        if period is not None:
            _enforce_calendar(draft, tables, facts)

        months_df = tables[SHIFT_LOG].select(month_key("shift_date")).distinct()
        months = {row[0] for row in months_df.collect()}
        if FACT_OEE in facts:
            upsert_oee(draft, oee_rows(tables), loaded_at, strict, months)

        def overwrite(fact: Table) -> None:
            draft.replace(
                fact,
                event_builders[fact](tables, streamed=True),
                regroup=_has_many_months(months),
            )

        run_concurrently(
            spark, [partial(overwrite, fact) for fact in facts if fact in EVENT_FACTS]
        )
        table_stats = enforce_all(open_snapshot_tables(draft), facts)
    row_counts = {fact.name: stats.size for fact, stats in table_stats.items()}
    logger.info("published %s in %s", row_counts, warehouse.root)
    return row_counts


def _enforce_calendar(
    draft: Transaction, tables: Tables, facts: Sequence[Table]
) -> None:
    """Raise before writing any facts if a fact row's date is missing from the date dimension."""
    shifts_df = tables[SHIFT_LOG].withColumn("date_key", date_key("shift_date"))
    unmatched_df = shifts_df.dropna(subset="date_key").join(
        draft.read(DIM_DATE), "date_key", "left_anti"
    )
    if unmatched_df.isEmpty():
        return
    tables = tables.with_views({SHIFT_LOG: unmatched_df})
    count_jobs = {
        FACT_OEE: lambda: oee_rows(tables)
        .groupBy(*OEE_GRAIN)
        .count()
        .filter("count = 1")
        .count(),
        FACT_DOWNTIME: lambda: downtime_rows(tables).count(),
        FACT_SCRAP: lambda: scrap_rows(tables).count(),
    }
    counts = run_concurrently(draft.spark, [count_jobs[fact] for fact in facts])
    label = f"{UNKNOWN_KEY}:{DIM_DATE.key}"
    if violations := [
        (fact.name, {label: count}) for fact, count in zip(facts, counts) if count
    ]:
        raise ConstraintError(*violations[0], **dict(violations[1:]))


def _merge_dimension(draft: Transaction, dimension: Dimension, rows: DataFrame) -> None:
    """Upsert a dimension. Rows absent from the source are kept, as old facts may reference them."""
    retained_df = draft.read(dimension).join(
        rows, [dimension.key, dimension.code], "left_anti"
    )
    draft.replace(dimension, dimension.conform(rows).unionByName(retained_df))


def upsert_oee(
    draft: Transaction,
    rows: DataFrame,
    loaded_at: datetime | None = None,
    strict: bool = False,
    within: Collection[int] | None = None,
) -> None:
    """Upsert rows into the OEE fact by grain key, rewriting only the affected month partitions.

    Matched rows get the new measures and keep their ``fact_id`` and ``shift_log_id``. Nothing is
    deleted. Rows with a duplicate grain key are ambiguous, so they all go to ``OEE_REJECTS``, or
    fail the load if ``strict`` is set. Passing the months that the rows cover as ``within``
    greatly reduces the shuffle.
    """
    max_id = draft.highest_key(FACT_OEE)
    rows = _with_stored_id(SHIFT_OEE.conform(rows), draft.read(FACT_OEE, within))
    incoming_df, row_count = number_rows(rows, "fact_id", after=max_id)
    duplicate_keys_df = materialize_lookup(
        find_duplicate_keys(incoming_df, OEE_GRAIN)
    ).rows
    if strict and (duplicate_count := duplicate_keys_df.count()):
        raise ConstraintError(FACT_OEE.name, {f"{DUPLICATE}:grain": duplicate_count})

    months = draft.partitions_for(FACT_OEE, incoming_df)
    load_ts = F.lit(loaded_at or datetime.now(timezone.utc))
    merged_df = incoming_df.join(duplicate_keys_df, OEE_GRAIN, "left_anti").withColumn(
        "created_at", load_ts
    )
    if months:
        merged_df = _merge_by_grain(draft.read(FACT_OEE, months), merged_df)
    # Rerunning a load with the same timestamp must not duplicate its rejects.
    existing_rejects_df = draft.read(OEE_REJECTS).filter(
        F.col("rejected_at") == load_ts
    )
    rejects_df = incoming_df.join(duplicate_keys_df, OEE_GRAIN, "left_semi").join(
        existing_rejects_df, OEE_GRAIN, "left_anti"
    )
    run_concurrently(
        draft.spark,
        [
            partial(
                draft.replace,
                FACT_OEE,
                merged_df,
                months,
                regroup=_has_many_months(within),
            ),
            partial(
                draft.append, OEE_REJECTS, rejects_df.withColumn("rejected_at", load_ts)
            ),
        ],
    )
    draft.note_highest_key(FACT_OEE, max_id + row_count)


def _has_many_months(months: Collection[int] | None) -> bool:
    return months is None or len(months) > MAX_FILES_PER_TASK


def _with_stored_id(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``stored_id`` from the existing row with the same grain key and shift (the usual match).

    OEE rows are already partitioned by shift, so joining on it alone shuffles only the stored IDs.
    """
    grain = F.struct(*OEE_GRAIN)
    ids_df = existing_df.select("shift_log_id", grain, "fact_id").toDF(
        "_shift", "_grain", "stored_id"
    )
    # Use BETWEEN because an equality would add the grain to the shuffle key on both sides.
    join_condition = (F.col("shift_log_id") == F.col("_shift")) & grain.between(
        ids_df["_grain"], ids_df["_grain"]
    )
    return rows.join(ids_df, join_condition, "left").drop("_shift", "_grain")


def _merge_by_grain(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming rows, keeping existing rows that match neither by ``stored_id`` nor grain."""
    unmatched_ids_df = find_missing_ids(
        existing_df, incoming_df.selectExpr("stored_id AS fact_id"), "fact_id"
    )
    unmatched_df = materialize(
        existing_df.join(
            materialize_lookup(unmatched_ids_df).rows, "fact_id", "left_semi"
        )
    )
    id_exprs = ["fact_id AS other_id", "shift_log_id AS other_shift"]
    lookup_df = materialize_lookup(unmatched_df.selectExpr(*OEE_GRAIN, *id_exprs)).rows
    replaced_ids_df = incoming_df.join(lookup_df, OEE_GRAIN).selectExpr(
        "other_id AS fact_id"
    )
    upserts_df = incoming_df.join(lookup_df, OEE_GRAIN, "left").withColumns(
        {
            "fact_id": F.coalesce("stored_id", "other_id", "fact_id"),
            "shift_log_id": F.coalesce("other_shift", "shift_log_id"),
        }
    )
    return FACT_OEE.conform(upserts_df).unionByName(
        unmatched_df.join(replaced_ids_df, "fact_id", "left_anti")
    )


def control_totals(
    snapshot: Snapshot, facts: Sequence[Table] = FACTS, by: Sequence[str] = ()
) -> DataFrame:
    """Return each fact table's row count and its sum of OEE, downtime minutes or scrap pieces."""

    def compute_totals(fact: Table) -> DataFrame:
        amount = F.expr(
            f"CAST(coalesce(sum({CONTROL_TOTAL_EXPRS[fact]}), 0) AS DECIMAL(24, 4)) AS amount"
        )
        return (
            snapshot.read(fact)
            .groupBy(*by)
            .agg(F.count("*").alias("row_count"), amount)
        )

    return union_with_label(
        "fact_name", {fact.name: compute_totals(fact) for fact in facts}
    )


def full_etl(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict: bool = False,
    period: Period | None = None,
) -> DataFrame:
    """Refresh all three facts in the warehouse ``target``, and return control totals per day."""
    warehouse = Warehouse(spark, target)
    refresh_facts(open_tables(spark, source), warehouse, strict=strict, period=period)
    return control_totals(warehouse.snapshot(), by=["date_key"])
