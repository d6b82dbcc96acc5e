"""Dry runs that replay a source's history through the loaders in a temporary warehouse.

They show how a second load handles late-arriving rows, void requests or an interruption before
the jobs are run against a production warehouse.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import key_to_month
from floorgauge.operators.combine import union_by_name, union_with_label
from floorgauge.operators.constraints import UNKNOWN_KEY
from floorgauge.operators.selection import materialize_lookup
from floorgauge.plans.calendar import Period
from floorgauge.plans.etl import CONTROL_TOTAL_EXPRS, control_totals, refresh_facts
from floorgauge.plans.history import logs_before, exclude_shifts
from floorgauge.plans.imports import copy_missing_tables, row_counts
from floorgauge.plans.inbox import LOG_QUARANTINE
from floorgauge.plans.incremental import (
    CURRENT_OEE,
    CURRENT_SCRAP,
    CURRENT_STOPS,
    catch_up_oee,
    restate_facts,
)
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.plans.seeding import seed_all, seed_master_data
from floorgauge.plans.staging import (
    MISSING_SHIFT_REASON,
    LOAD_RECEIPTS,
    InboxLoad,
    delete_shifts,
    stage_logs,
)
from floorgauge.sources.model import (
    DIM_DATE,
    DIM_MACHINE,
    DIMENSIONS,
    EVENT_FACTS,
    FACT_DOWNTIME,
    FACT_OEE,
    FACT_SCRAP,
    FACTS,
    LOG_INBOX,
    LOGS,
    MASTER_DATA,
    SHIFT_LOG,
    SHIFT_VOIDS,
)
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import ConstraintError
from floorgauge.sources.scratch import scratch_scope
from floorgauge.sources.tables import Source, open_tables
from floorgauge.sources.warehouse import Snapshot, Warehouse


def oee_fact_upsert(
    spark: SparkSession,
    source: Source,
    first_load: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc),
    second_load: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc),
    strict: bool = False,
) -> DataFrame:
    """Return the OEE fact after upserting the logs as of ``first_load``, then all unvoided shifts.

    Rows that still have the first load's timestamp were absent from the second load.
    With ``strict``, duplicates at the fact's grain fail the load instead of being rejected.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark)
    refresh_facts(
        logs_before(tables, first_load), warehouse, [FACT_OEE], first_load, strict
    )
    unvoided_tables = exclude_shifts(tables, tables[SHIFT_VOIDS])
    refresh_facts(unvoided_tables, warehouse, [FACT_OEE], second_load, strict)
    return warehouse.snapshot().read(FACT_OEE)


def event_facts_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Return event fact control totals after refreshing with, then without, voided shifts."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark)
    totals = {}
    for refresh_number, logs in enumerate(
        [tables, exclude_shifts(tables, tables[SHIFT_VOIDS])], start=1
    ):
        refresh_facts(logs, warehouse, EVENT_FACTS)
        totals[refresh_number] = control_totals(warehouse.snapshot(), EVENT_FACTS)
    return union_with_label("refresh_number", totals)


def oee_incremental_refresh(
    spark: SparkSession,
    source: Source,
    last_refresh: datetime = datetime(2026, 4, 24, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the OEE rows added or restated by log rows created since ``last_refresh``."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark)
    catch_up_oee(
        spark, logs_before(tables, last_refresh), warehouse.root, as_of=last_refresh
    )
    return catch_up_oee(spark, tables, warehouse.root)


def seed_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return dimension row counts before and after two seed runs; the second must insert nothing."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark)
    with warehouse.update() as txn:
        copy_missing_tables(txn, tables, MASTER_DATA)

    def count_rows(alias: str) -> DataFrame:
        return row_counts(warehouse.snapshot(), DIMENSIONS).withColumnRenamed(
            "row_count", alias
        )

    runs = {}
    for run_number in (1, 2):
        before_df = count_rows("rows_before")
        seed_all(spark, tables, warehouse.root)
        runs[run_number] = before_df.join(
            count_rows("rows_after"), "table_name"
        ).selectExpr(
            "table_name",
            "rows_before",
            "rows_after - rows_before AS rows_inserted",
            "rows_after",
        )
    return union_with_label("run_number", runs)


def staging_load_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows added per log and day when a load is interrupted halfway and restarted."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark)
    stage_logs(tables, warehouse)

    interrupted_load = InboxLoad(warehouse, tables[LOG_INBOX])
    days = interrupted_load.pending_days()
    interrupted_load.commit_days(days[: len(days) // 2])
    InboxLoad(Warehouse(spark, warehouse.root), tables[LOG_INBOX]).commit_all()

    snapshot = warehouse.snapshot()
    return (
        _get_log_ids(snapshot)
        .join(snapshot.read(LOAD_RECEIPTS), ["log_name", "new_id"])
        .groupBy("shift_date", "log_name")
        .agg(F.count("*").alias("rows_added"), F.max("attempt").alias("attempt"))
    )


def calendar_bounded_load(
    spark: SparkSession,
    source: Source,
    narrow: Period = (date(2026, 2, 1), date(2026, 7, 31)),
    wide: Period = (date(2025, 11, 1), date(2026, 7, 31)),
) -> DataFrame:
    """Return the control totals after each of three refreshes with an explicit calendar range.

    The first loads only shifts in the ``narrow`` period. The second loads all shifts and is rejected
    if it has ``outside_rows``. The third loads all shifts with the ``wide`` period.
    """
    tables = open_tables(spark, source)
    in_period_df = tables[SHIFT_LOG].filter(F.col("shift_date").between(*narrow))
    loads = [
        (tables.with_views({SHIFT_LOG: in_period_df}), narrow),
        (tables, narrow),
        (tables, wide),
    ]
    warehouse, runs = Warehouse(spark), {}
    for run_number, (logs, period) in enumerate(loads, start=1):
        out_of_range_counts = dict.fromkeys((fact.name for fact in FACTS), 0)
        try:
            refresh_facts(logs, warehouse, period=period)
        except ConstraintError as error:
            for name, violations in error.by_table.items():
                out_of_range_counts[name] = violations.get(
                    f"{UNKNOWN_KEY}:{DIM_DATE.key}", 0
                )
            if not any(out_of_range_counts.values()):
                raise
        snapshot = warehouse.snapshot()
        counts_by_fact = F.create_map(
            *(F.lit(value) for item in out_of_range_counts.items() for value in item)
        )
        runs[run_number] = control_totals(snapshot).select(
            "fact_name",
            F.lit(not any(out_of_range_counts.values())).alias("published"),
            counts_by_fact[F.col("fact_name")].cast("long").alias("outside_rows"),
            F.lit(snapshot.read(DIM_DATE).count()).cast("long").alias("calendar_days"),
            "row_count",
            "amount",
        )
    return union_with_label("run_number", runs)


def facts_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each fact's changes by machine and month after applying new codes and voids."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark)
    restate_facts(spark, tables, warehouse.root)
    before = warehouse.snapshot()
    with warehouse.update() as txn:
        seed_master_data(txn, tables)
    delete_shifts(tables, warehouse, tables[SHIFT_VOIDS])
    restate_facts(spark, warehouse.root, warehouse.root)
    after = warehouse.snapshot()

    def summarize_changes(fact: UpsertTable, amount_expr: str) -> DataFrame:
        key_columns = [*fact.key, "machine_key", "date_key"]
        old_df = fact.read(before).selectExpr(*key_columns, "-1 AS gain")
        new_df = fact.read(after).selectExpr(*key_columns, "1 AS gain")
        changed_keys_df = materialize_lookup(fact.touched_keys(before, after)).rows
        changes_df = union_by_name([old_df, new_df]).join(
            changed_keys_df, fact.key, "left_semi"
        )
        net_changes_df = changes_df.groupBy(*key_columns).agg(
            F.sum("gain").alias("gain")
        )
        current_df = fact.read(after).selectExpr(
            *key_columns, "1 AS now", f"{amount_expr} AS amount"
        )
        return (
            union_by_name([net_changes_df, current_df])
            .groupBy("machine_key", key_to_month().alias("month_key"))
            .agg(
                F.expr("sum(greatest(gain, 0)) AS rows_added"),
                F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
                F.expr("count(now) AS row_count"),
                F.expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(24, 4)) AS amount"),
            )
        )

    summaries = {
        "oee_transform": summarize_changes(CURRENT_OEE, CONTROL_TOTAL_EXPRS[FACT_OEE]),
        FACT_DOWNTIME.name: summarize_changes(
            CURRENT_STOPS, CONTROL_TOTAL_EXPRS[FACT_DOWNTIME]
        ),
        FACT_SCRAP.name: summarize_changes(
            CURRENT_SCRAP, CONTROL_TOTAL_EXPRS[FACT_SCRAP]
        ),
    }
    summary_df = union_with_label("fact_name", summaries)
    enriched_df = with_dimension_code(
        summary_df, open_tables(spark, warehouse.root), DIM_MACHINE
    )
    return enriched_df.select("fact_name", "machine_code", *summary_df.columns[2:])


def quarantine_replay(
    spark: SparkSession,
    source: Source,
    cut: datetime = datetime(2026, 5, 6, tzinfo=timezone.utc),
    voided_day: date = date(2026, 5, 5),
) -> DataFrame:
    """Return each entry's status after three batches, and the batch (``delivery``) that loaded it.

    The first batch loads entries received before ``cut``; its shifts on ``voided_day`` are then
    deleted. The second loads the rest, along with quarantined child entries whose shifts have now
    arrived. The third replays the entire inbox.
    """
    tables = open_tables(spark, source)
    inbox_df = tables[LOG_INBOX]
    before_cutoff = (F.col("received_at") < cut).eqNullSafe(True)
    warehouse = Warehouse(spark)
    stage_logs(tables, warehouse)

    def load_batch(batch_df: DataFrame) -> None:
        with scratch_scope():
            InboxLoad(Warehouse(spark, warehouse.root), batch_df).commit_all()

    load_batch(inbox_df.filter(before_cutoff))
    shifts_df = (
        warehouse.snapshot()
        .read(LOAD_RECEIPTS)
        .filter(F.col("log_name") == SHIFT_LOG.name)
    )
    voided_ids_df = shifts_df.filter(F.col("shift_date") == voided_day).selectExpr(
        "new_id AS shift_log_id"
    )
    delete_shifts(tables, warehouse, voided_ids_df)
    load_batch(inbox_df.filter(~before_cutoff))
    load_batch(inbox_df)

    snapshot = warehouse.snapshot()
    log_ids_df = _get_log_ids(snapshot).withColumn("in_log", F.lit(True))
    loaded_df = snapshot.read(LOAD_RECEIPTS).join(
        log_ids_df, ["log_name", "new_id"], "left"
    )
    quarantined_df = snapshot.read(LOG_QUARANTINE).select(
        "entry_id",
        "log_name",
        F.array_contains("reasons", MISSING_SHIFT_REASON).alias("is_orphan"),
    )
    status = """CASE WHEN any(NOT is_orphan) THEN 'invalid' WHEN any(in_log) THEN 'loaded'
                     WHEN count(attempt) > 0 THEN 'voided' ELSE 'no_shift' END AS status"""
    return (
        union_by_name([loaded_df, quarantined_df])
        .groupBy("entry_id", "log_name")
        .agg(
            F.expr(status),
            F.expr("max(attempt) AS delivery"),
            F.expr("count(in_log) AS stored_rows"),
            F.expr("count(is_orphan) > 0 AS quarantined"),
        )
    )


def _get_log_ids(snapshot: Snapshot) -> DataFrame:
    ids = {
        log.name: snapshot.read(log).selectExpr(f"{log.key} AS new_id") for log in LOGS
    }
    return union_with_label("log_name", ids)
