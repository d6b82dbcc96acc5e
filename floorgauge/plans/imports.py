"""Import existing tables into a warehouse from Parquet or CSV exports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.combine import (
    run_concurrently,
    union_by_name,
    union_with_label,
)
from floorgauge.operators.constraints import (
    MISSING,
    OVERSIZED,
    DUPLICATE,
    RULE,
    UNKNOWN_KEY,
    Check,
    violation_labels,
    enforce_all,
    row_checks,
)
from floorgauge.operators.duplicates import find_duplicate_ids
from floorgauge.operators.selection import (
    id_bit,
    id_block_of,
    id_bitmasks,
    find_missing_ids,
    materialize_lookup,
)
from floorgauge.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from floorgauge.sources.model import LOGS, MACHINE_TIERS, SHIFT_LOG
from floorgauge.sources.schema import ConstraintError, Table, unconstrained_fields
from floorgauge.sources.scratch import materialize, scratch_scope
from floorgauge.sources.tables import Source, Tables, open_tables, open_snapshot_tables
from floorgauge.sources.warehouse import Transaction, Snapshot, Warehouse

# Rejected records as JSON (or raw text if parsing failed), with all their rejection reasons.
IMPORT_QUARANTINE = Table(
    "import_quarantine",
    unconstrained_fields(
        import_number="int",
        table_name="string",
        record="string",
        reasons="array<string>",
    ),
    packed=True,
)
# Row statuses from the latest import.
IMPORT_OUTCOME = Table(
    "import_outcome",
    unconstrained_fields(
        log_name="string", row_id="bigint", status="string", row_count="bigint"
    ),
    packed=True,
)

_IMPORTS = "imports"
# Maps the kind of a rejected row's first failed check to its status.
_STATUSES = {
    MISSING: "not_null",
    OVERSIZED: "bounds",
    RULE: "row_rule",
    DUPLICATE: "unique",
    UNKNOWN_KEY: "foreign_key",
}


def copy_missing_tables(
    txn: Transaction,
    tables: Tables,
    required_tables: Sequence[Table],
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Create any ``required_tables`` the warehouse lacks, copying from the source if available.

    Each table is copied once, after which the warehouse is the source of truth. A log that violates
    a constraint is rejected entirely; use ``import_logs`` to load only its valid rows.
    All log rows are validated and their ids reserved, including those ``row_filter`` excludes.
    """
    missing = [table for table in required_tables if table not in txn]
    source_dfs = {t: tables[t] if t in tables else t.empty(txn.spark) for t in missing}
    jobs = [
        partial(txn.replace, table, row_filter(df)) for table, df in source_dfs.items()
    ]
    logs = [table for table in missing if table in LOGS]
    validate = partial(
        enforce_all, open_snapshot_tables(txn).with_views(source_dfs), logs
    )
    for log, stats in run_concurrently(txn.spark, [validate, *jobs])[0].items():
        txn.note_highest_key(log, stats.highest_key)


def row_counts(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table with its stored ``row_count``."""
    counts = {
        t.name: snapshot.read(t).selectExpr("count(*) AS row_count") for t in tables
    }
    return union_with_label("table_name", counts)


def import_tiers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's machine tiers, used by reports, with those from the source."""
    with Warehouse(spark, target).update() as txn:
        return txn.replace(MACHINE_TIERS, open_tables(spark, source)[MACHINE_TIERS])


def import_logs(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Append the source log rows that satisfy every constraint, preserving their ids.

    Returns row counts by log, id and ``status``: either ``imported`` or the first failed check of
    ``not_null``, ``bounds``, ``row_rule``, ``unique`` and ``foreign_key``. All rows with a duplicate
    id are rejected, so re-importing adds no log rows. Rejected rows go to ``IMPORT_QUARANTINE``;
    with ``strict``, any rejected row aborts the import.
    """
    tables = open_tables(spark, source)
    with Warehouse(spark, target).update() as txn, scratch_scope():
        _validate_and_import(
            txn, {log: tables[log] for log in LOGS if log in tables}, [], strict
        )
    return txn.read(IMPORT_OUTCOME)


def import_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    logs: Sequence[Table] = LOGS,
    crlf: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Import the CSV files in ``<source>/<log>/`` as ``import_logs`` would; return the row counts.

    Values are read as is, without schema inference. Malformed records are also rejected and are
    quarantined as raw text. Set ``crlf`` for files with Windows line endings.
    """
    with Warehouse(spark, target).update() as txn, scratch_scope():
        csv_dfs = [read_csv(spark, f"{source}/{log.name}", log, crlf) for log in logs]
        raw_dfs = dict(
            zip(
                logs,
                run_concurrently(spark, [partial(materialize, df) for df in csv_dfs]),
            )
        )
        parsed_dfs = {
            log: df.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL")
            for log, df in raw_dfs.items()
        }
        corrupt_dfs = [
            df.selectExpr(
                f"'{log.name}' AS table_name",
                f"{CORRUPT_RECORD_COLUMN} AS record",
                "array('unparsed') reasons",
            ).dropna()
            for log, df in raw_dfs.items()
        ]
        _validate_and_import(txn, parsed_dfs, corrupt_dfs, strict)
    return row_counts(txn, [*logs, IMPORT_QUARANTINE])


def _validate_and_import(
    txn: Transaction,
    source_dfs: Mapping[Table, DataFrame],
    corrupt_dfs: Sequence[DataFrame],
    strict: bool,
) -> None:
    validated_dfs = {}

    def append_valid_rows(log: Table) -> None:
        max_key = txn.highest_key(log)
        validated_dfs[log], shuffled = _review(
            txn, log, source_dfs[log].select(log.columns)
        )
        appended_df = txn.append(
            log, validated_dfs[log].filter("size(reasons) = 0"), regroup=shuffled
        )
        txn.note_highest_key(
            log, max(max_key, appended_df.agg(F.max(log.key)).first()[0] or 0)
        )

    # Load shifts first so that the child logs' foreign keys resolve.
    for logs in (source_dfs.keys() & {SHIFT_LOG}, source_dfs.keys() - {SHIFT_LOG}):
        run_concurrently(txn.spark, [partial(append_valid_rows, log) for log in logs])

    import_number = txn.marks[_IMPORTS] = txn.marks.get(_IMPORTS, 0) + 1
    rejected_df = union_by_name(
        [
            *corrupt_dfs,
            *(_rejected_records(log, df) for log, df in validated_dfs.items()),
        ]
    )
    rejected_df = rejected_df.withColumn("import_number", F.lit(import_number))
    outcomes = {
        log.name: _import_outcome(log, validated_dfs[log]) for log in source_dfs
    }
    jobs = [
        partial(txn.append, IMPORT_QUARANTINE, rejected_df),
        partial(txn.replace, IMPORT_OUTCOME, union_with_label("log_name", outcomes)),
    ]
    reasons_df = run_concurrently(txn.spark, jobs)[0].select(
        F.explode("reasons").alias("reason")
    )
    if strict and (violations := dict(reasons_df.groupBy("reason").count().collect())):
        raise ConstraintError("the import", violations)


def _review(snapshot: Snapshot, log: Table, df: DataFrame) -> tuple[DataFrame, bool]:
    """Add each row's rejection ``reasons`` and a ``shares_id`` flag for duplicates in the batch.

    Only lookups of the violating ids are joined to the rows. If these are too large to broadcast,
    the result is materialized so that the shuffle runs only once. The second return value
    indicates whether the rows were shuffled.
    """
    duplicate_lookup = materialize_lookup(
        _duplicate_id_bitmasks(df, snapshot.read(log), log.key)
    )
    shuffled = not duplicate_lookup.is_broadcast
    flagged_df = df.withColumn("block", id_block_of(log.key)).join(
        duplicate_lookup.rows, "block", "left"
    )
    checks = row_checks(log, df.columns)
    checks.append(
        Check(DUPLICATE, log.key, f"((taken | shared) & {id_bit(log.key)}) != 0")
    )
    for parent in log.parents:
        flag_column = f"_no_{parent.name}"
        missing_ids_df = find_missing_ids(df, snapshot.read(parent), parent.key)
        missing_lookup = materialize_lookup(
            missing_ids_df.withColumn(flag_column, F.lit(True))
        )
        shuffled |= not missing_lookup.is_broadcast
        flagged_df = flagged_df.join(missing_lookup.rows, parent.key, "left")
        checks.append(Check(UNKNOWN_KEY, parent.key, flag_column))
    shares_id = F.expr(
        f"{log.key} IS NULL OR (zeroifnull(shared) & {id_bit(log.key)}) != 0"
    )
    validated_df = flagged_df.select(
        *log.columns,
        violation_labels(checks).alias("reasons"),
        shares_id.alias("shares_id"),
    )
    return materialize(validated_df) if shuffled else validated_df, shuffled


def _duplicate_id_bitmasks(
    df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return per-block bitmasks of incoming ids that exist (``taken``) or repeat (``shared``)."""
    sources = {
        "offered": df,
        "held": existing_df,
        "shared": find_duplicate_ids(df, key),
    }
    return (
        union_by_name(
            id_bitmasks(ids_df, key, name) for name, ids_df in sources.items()
        )
        .groupBy("block")
        .agg(
            F.expr("zeroifnull(bit_or(offered) & bit_or(held)) AS taken"),
            F.expr("zeroifnull(bit_or(shared)) AS shared"),
        )
        .filter("(taken | shared) != 0")
    )


def _rejected_records(log: Table, validated_df: DataFrame) -> DataFrame:
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    record = F.to_json(F.struct(*log.columns), json_options).alias("record")
    table_name = F.lit(log.name).alias("table_name")
    return validated_df.filter("size(reasons) > 0").select(
        table_name, record, "reasons"
    )


def _import_outcome(log: Table, validated_df: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN '{kind}' THEN '{status}'" for kind, status in _STATUSES.items()
    )
    status = f"CASE split_part(get(reasons, 0), ':', 1) {cases} ELSE 'imported' END AS status"
    status_df = validated_df.selectExpr(f"{log.key} AS row_id", status, "shares_id")
    unique_df = status_df.filter("NOT shares_id").selectExpr(
        "row_id", "status", "1L AS row_count"
    )
    duplicate_groups = status_df.filter("shares_id").groupBy("row_id", "status")
    return unique_df.unionByName(duplicate_groups.agg(F.count("*").alias("row_count")))
