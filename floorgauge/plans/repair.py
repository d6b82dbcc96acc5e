"""Repair the voided shifts, mistyped codes and duplicate entries found by the audits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.audits.keys import unknown_code_audit
from floorgauge.audits.logs import duplicate_check_columns
from floorgauge.operators.combine import run_concurrently, union_with_label
from floorgauge.operators.constraints import enforce_all
from floorgauge.operators.duplicates import find_duplicate_rows
from floorgauge.plans.staging import VOIDED_SHIFTS
from floorgauge.sources.model import (
    CHILD_LOGS,
    CODED_COLUMNS,
    LOGS,
    SHIFT_LOG,
    SHIFT_VOIDS,
)
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.scratch import materialize, scratch_scope
from floorgauge.sources.tables import Source, open_tables, open_snapshot_tables
from floorgauge.sources.warehouse import Transaction, Warehouse

REPAIRS = Table(
    "log_repairs",
    unconstrained_fields(
        log_name="string",
        row_id="bigint",
        action="string",
        kept_id="bigint",
        shift_log_id="bigint",
        code="string",
        scrap_reason_code="string",
    ),
)


def staging_repair(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write repaired copies of the four logs that pass a strict refresh, and return the repairs.

    Voided shifts and their child rows are removed first. Codes that differ from a known code only
    in case or surrounding spaces are corrected. Shifts with the same date, type and machine are
    then merged into the first, and identical child rows are deduplicated, keeping the first.

    Each removed or changed row is reported as ``voided``, as a ``duplicate`` of ``kept_id``,
    or as ``corrected`` with its updated shift id and codes. The source is not modified.
    """
    tables = open_tables(spark, source)
    with Warehouse(spark, target).update() as txn, scratch_scope():
        lookups = [
            tables[SHIFT_VOIDS].selectExpr("shift_log_id", "true AS voided").distinct(),
            unknown_code_audit(spark, tables).dropna(subset="suggested_code"),
        ]
        voids_df, suggestions_df = run_concurrently(
            spark, [partial(materialize, df) for df in lookups]
        )

        def plan_log_repairs(
            log: Table, merges_df: DataFrame | None = None
        ) -> DataFrame:
            df = tables[log].join(voids_df, "shift_log_id", "left")
            return _plan_repairs(
                log, _apply_corrections(log, df, suggestions_df, merges_df)
            )

        shift_repairs_df = plan_log_repairs(SHIFT_LOG)
        merges_df = shift_repairs_df.filter("action = 'duplicate'").select(
            "row_id", "kept_id"
        )
        child_repair_dfs = run_concurrently(
            spark, [partial(plan_log_repairs, log, merges_df) for log in CHILD_LOGS]
        )
        repairs = dict(zip(LOGS, [shift_repairs_df, *child_repair_dfs]))

        all_repairs_df = union_with_label(
            "log_name", {log.name: df for log, df in repairs.items()}
        )
        removed_shifts_df = shift_repairs_df.filter("action != 'corrected'").selectExpr(
            "row_id AS shift_log_id"
        )
        jobs = [
            partial(txn.append, REPAIRS, all_repairs_df),
            partial(txn.append, VOIDED_SHIFTS, removed_shifts_df),
            *(
                partial(_apply_repairs, txn, log, tables[log], repairs[log])
                for log in LOGS
            ),
        ]
        report_df = run_concurrently(spark, jobs)[0]
        enforce_all(open_snapshot_tables(txn), LOGS)
    return report_df


def _get_code_columns(log: Table) -> dict[str, str]:
    """Map the log's code columns to their column names in ``REPAIRS``."""
    columns = [column for table, column, _ in CODED_COLUMNS if table is log]
    return dict(zip(columns, ("code", "scrap_reason_code")))


def _apply_corrections(
    log: Table, rows: DataFrame, suggestions_df: DataFrame, merges_df: DataFrame | None
) -> DataFrame:
    """Correct codes, remap merged shift ids and flag the modified rows as ``changed``."""
    replacements = {} if merges_df is None else {"shift_log_id": merges_df}
    for column in _get_code_columns(log):
        column_suggestions_df = suggestions_df.filter(
            f"log_name = '{log.name}' AND column_name = '{column}'"
        )
        replacements[column] = column_suggestions_df.select("code", "suggested_code")
    rows = rows.withColumns({"row_id": F.col(log.key), "changed": F.lit(False)})
    for column, mapping_df in replacements.items():
        changed = F.col("changed") | F.isnotnull("better")
        rows = rows.join(mapping_df.toDF(column, "better"), column, "left")
        rows = rows.withColumns(
            {column: F.coalesce("better", column), "changed": changed}
        )
        rows = rows.drop("better")
    return rows


def _plan_repairs(log: Table, rows: DataFrame) -> DataFrame:
    unvoided_df = rows.filter("voided IS NULL").select(
        "row_id", *duplicate_check_columns(log)
    )
    duplicates_df = find_duplicate_rows(unvoided_df, "row_id").selectExpr(
        "row_id", "first_id AS kept_id"
    )
    action = """CASE WHEN voided THEN 'voided' WHEN kept_id IS NOT NULL THEN 'duplicate'
                     WHEN changed THEN 'corrected' END"""
    column_mapping = {"shift_log_id": "shift_log_id", **_get_code_columns(log)}
    corrected_exprs = (
        f"IF(action = 'corrected', {column}, NULL) AS {alias}"
        for column, alias in column_mapping.items()
    )
    return materialize(
        rows.join(materialize(duplicates_df), "row_id", "left")
        .withColumn("action", F.expr(action))
        .dropna(subset="action")
        .selectExpr("row_id", "action", "kept_id", *corrected_exprs)
    )


def _apply_repairs(
    draft: Transaction, log: Table, rows: DataFrame, repairs: DataFrame
) -> None:
    """Overwrite the log with its repaired rows. The ids of removed rows are never reused."""
    max_key = max(draft.highest_key(log), rows.agg(F.max(log.key)).first()[0] or 0)
    column_mapping = {"shift_log_id": "shift_log_id", **_get_code_columns(log)}
    repaired_df = (
        rows.join(
            repairs.selectExpr(f"row_id AS {log.key}", "struct(*) repair"),
            log.key,
            "left",
        )
        .filter("repair IS NULL OR repair.action = 'corrected'")
        .withColumns(
            {
                column: F.coalesce(f"repair.{alias}", column)
                for column, alias in column_mapping.items()
            }
        )
    )
    draft.replace(log, repaired_df, regroup=True)
    draft.note_highest_key(log, max_key)
