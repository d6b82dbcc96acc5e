"""Load inbox entries into the four log tables and cascade-delete voided shifts."""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.combine import run_concurrently, union_with_label
from floorgauge.operators.constraints import UNKNOWN_KEY
from floorgauge.operators.ranking import number_rows
from floorgauge.operators.selection import materialize_lookup
from floorgauge.plans.imports import copy_missing_tables
from floorgauge.plans.inbox import (
    LOG_QUARANTINE,
    LOG_ROUTES,
    InboxRoute,
    quarantine,
    validate_log_entries,
)
from floorgauge.sources.model import LOG_INBOX, LOGS, SHIFT_LOG, SHIFT_VOIDS
from floorgauge.sources.schema import (
    ConstraintError,
    Table,
    id_partition_expr,
    unconstrained_fields,
)
from floorgauge.sources.scratch import materialize, materialize_from, scratch_scope
from floorgauge.sources.tables import Source, Tables, open_tables
from floorgauge.sources.warehouse import Transaction, Snapshot, Warehouse

# One row per loaded entry. Makes reloads idempotent and links late-arriving children to shifts.
LOAD_RECEIPTS = Table(
    "load_receipts",
    unconstrained_fields(
        entry_id="bigint",
        log_name="string",
        new_id="bigint",
        shift_date="date",
        attempt="int",
    ),
    partition=id_partition_expr("entry_id"),
)

# Tombstones for deleted shifts. Their receipts are kept so a redelivery cannot reinsert them.
VOIDED_SHIFTS = Table("voided_shifts", unconstrained_fields(shift_log_id="bigint"))

# Rejection reason for an otherwise valid child entry whose parent shift is not in the log.
MISSING_SHIFT_REASON = f"{UNKNOWN_KEY}:shift_entry_id"

_LOAD_ATTEMPTS_KEY = "load_attempts"
_IS_SHIFT = f"log_name = '{SHIFT_LOG.name}'"
_IDENTITY_COLUMNS = ["entry_id", "log_name", "shift_entry_id", "shift_date"]
_QUANTITY_COLUMNS = [
    c.name for log in LOGS for c in log.fields if c.default is not None
]


class InboxLoad:
    """A single inbox load attempt that validates all entries and assigns ids before committing.

    ``entries`` holds each distinct entry with its ``status``: ``invalid`` if it fails validation,
    ``voided`` if it was loaded and later deleted, ``no_shift`` for a child whose shift is not in
    the log, otherwise ``loaded``. Quarantined children of the inbox's shifts are retried.
    Entries committed by a previous attempt keep their ids and are not rewritten. No other writer
    may modify the warehouse between the start of the attempt and its commits.
    """

    def __init__(
        self, warehouse: Warehouse, inbox: DataFrame, loaded_at: datetime | None = None
    ):
        self._warehouse = warehouse
        self._version = warehouse.latest_version()
        self._loaded_at = loaded_at or datetime.now(timezone.utc)
        snapshot = warehouse.snapshot(self._version)
        self.attempt = snapshot.marks.get(_LOAD_ATTEMPTS_KEY, 0) + 1

        self._waiting = _find_retryable_orphans(snapshot, inbox)
        self._inbox = inbox.select(LOG_INBOX.columns)
        if self._waiting is not None:
            self._inbox = self._inbox.unionByName(self._waiting)
        self.entries = materialize_from(
            warehouse.spark, partial(self._review, snapshot)
        )
        self._pending = self.entries.filter("status = 'loaded' AND NOT committed")

    def require_all_valid(self) -> None:
        """Raise ``ConstraintError`` if any entry would be rejected."""
        reasons = self.entries.select(F.explode("reasons").alias("reason"))
        if violations := dict(reasons.groupBy("reason").count().collect()):
            raise ConstraintError(LOG_INBOX.name, violations)

    def pending_days(self) -> list[date]:
        """Return the sorted shift dates that have pending entries."""
        return sorted(
            row[0] for row in self._pending.select("load_day").distinct().collect()
        )

    def commit_all(self, days_per_commit: int | None = None) -> None:
        """Commit all pending entries at once, or oldest first in batches of ``days_per_commit``.

        If the attempt is interrupted between batches, the next attempt resumes from there.
        """
        if days_per_commit is not None:
            days = self.pending_days()
            for end in range(days_per_commit, len(days), days_per_commit):
                self.commit_days(days[end - days_per_commit : end])
        self._commit(self._pending)
        self._pending = self._pending.limit(0)

    def commit_days(self, days: Sequence[date]) -> None:
        """Commit the pending shifts for the given dates along with all their child entries."""
        in_batch = F.col("load_day").isin(list(days))
        self._commit(self._pending.filter(in_batch))
        self._pending = self._pending.filter(~in_batch)

    def outcome(self) -> DataFrame:
        """Return each entry's status, its ids and the quantities stored in its log table."""
        quantities = [
            F.when(
                F.expr(f"status = 'loaded' AND {route.selects}"),
                route.values()[column.name],
            )
            .cast(column.type)
            .alias(column.name)
            for route in LOG_ROUTES
            for column in route.table.fields
            if column.default is not None
        ]
        base_columns = ["entry_id", "log_name", "status", "new_id", "shift_log_id"]
        return self.entries.select(*base_columns, *quantities)

    def _review(self, snapshot: Snapshot) -> DataFrame:
        """Validate entries, assign ids and link to shifts. Text columns are rejoined on write."""
        validated = validate_log_entries(
            self._inbox, _IDENTITY_COLUMNS + _QUANTITY_COLUMNS
        )
        # Assigning ids in entry order keeps each day's shifts clustered in the stored logs.
        jobs = [partial(number_rows, validated.orderBy("entry_id"), "position")]
        jobs += [partial(snapshot.highest_key, log) for log in LOGS]
        (numbered, row_count), *max_ids = run_concurrently(snapshot.spark, jobs)
        self._highest_ids = {
            log: max_id + row_count for log, max_id in zip(LOGS, max_ids)
        }

        entry_ids = numbered.selectExpr(
            "explode(array(entry_id, shift_entry_id)) AS entry_id"
        )
        receipts = snapshot.read(
            LOAD_RECEIPTS, snapshot.partitions_for(LOAD_RECEIPTS, entry_ids)
        )
        with_ids = _assign_ids(numbered, receipts, dict(zip(LOGS, max_ids)))
        return _link_to_shifts(with_ids, receipts, snapshot.read(VOIDED_SHIFTS))

    def _commit(self, entries: DataFrame) -> None:
        receipts = entries.withColumns(
            {"shift_date": F.col("load_day"), "attempt": F.lit(self.attempt)}
        )
        with self._warehouse.update(base=self._version) as txn:
            jobs = [partial(self._append, txn, route, entries) for route in LOG_ROUTES]
            jobs.append(partial(txn.append, LOAD_RECEIPTS, receipts, regroup=True))
            jobs.append(partial(self._update_quarantine, txn, entries))
            run_concurrently(txn.spark, jobs)
            txn.marks[_LOAD_ATTEMPTS_KEY] = self.attempt
        self._version += 1

    def _append(self, txn: Transaction, route: InboxRoute, entries: DataFrame) -> None:
        log = route.table
        generated_columns = {
            "shift_log_id": F.col("shift_log_id"),
            log.key: F.col("new_id"),
            "created_at": F.lit(self._loaded_at),
        }
        ids = entries.filter(route.selects).select("entry_id", "new_id", "shift_log_id")
        df = (
            self._inbox.filter(route.selects)
            .dropDuplicates(["entry_id"])
            .join(ids, "entry_id")
        )
        txn.append(
            log, df.withColumns(route.values() | generated_columns), regroup=True
        )
        txn.note_highest_key(log, self._highest_ids[log])

    def _update_quarantine(self, txn: Transaction, loaded: DataFrame) -> None:
        """Remove loaded entries from quarantine and, on the first commit, add rejected ones."""
        if self._waiting is not None:
            released = self._waiting.join(loaded, "entry_id", "left_semi")
            txn.replace_matching(LOG_QUARANTINE, released.select("entry_id"))
        if txn.marks.get(_LOAD_ATTEMPTS_KEY) != self.attempt:
            rejected = self.entries.filter("size(reasons) > 0").select(
                "entry_id", "reasons"
            )
            quarantine(
                txn, LOG_QUARANTINE, self._inbox.join(rejected, "entry_id").distinct()
            )


def _find_retryable_orphans(snapshot: Snapshot, inbox: DataFrame) -> DataFrame | None:
    """Return quarantined orphans whose parent shift is in the inbox, or None if there are none."""
    if not snapshot.partitions(LOG_QUARANTINE):
        return None
    shifts = inbox.filter(_IS_SHIFT).selectExpr("entry_id AS shift_entry_id")
    orphans = snapshot.read(LOG_QUARANTINE).filter(
        F.array_contains("reasons", MISSING_SHIFT_REASON)
    )
    retryable = materialize(
        orphans.join(shifts, "shift_entry_id", "left_semi").drop("reasons")
    )
    return None if retryable.isEmpty() else retryable


def _assign_ids(
    entries: DataFrame, receipts: DataFrame, max_ids: dict[Table, int]
) -> DataFrame:
    cases = " ".join(
        f"WHEN '{log.name}' THEN {max_id}L" for log, max_id in max_ids.items()
    )
    return entries.join(
        receipts.selectExpr("entry_id", "new_id AS earlier_id"), "entry_id", "left"
    ).selectExpr(
        *_IDENTITY_COLUMNS,
        *_QUANTITY_COLUMNS,
        "reasons",
        "earlier_id IS NOT NULL AS committed",
        f"coalesce(earlier_id, CASE log_name {cases} END + position) AS new_id",
    )


def _link_to_shifts(
    entries: DataFrame, receipts: DataFrame, voided: DataFrame
) -> DataFrame:
    exprs = ["entry_id AS parent", "new_id AS shift_log_id", "shift_date AS load_day"]
    new_shifts = entries.filter(f"{_IS_SHIFT} AND size(reasons) = 0 AND NOT committed")
    existing_shifts = (
        receipts.filter(_IS_SHIFT)
        .selectExpr(*exprs)
        .join(voided, "shift_log_id", "anti")
    )
    shifts = new_shifts.selectExpr(*exprs).unionByName(existing_shifts)
    # Entries without a shift reference join on their own id to avoid skew on a null join key.
    parent_key = F.expr(
        f"IF({_IS_SHIFT}, entry_id, coalesce(shift_entry_id, entry_id))"
    )
    status = F.expr("""CASE WHEN size(reasons) > 0 THEN 'invalid'
                WHEN shift_log_id IS NULL THEN IF(committed, 'voided', 'no_shift')
                ELSE 'loaded' END""")
    return (
        entries.withColumn("parent", parent_key)
        .join(shifts, "parent", "left")
        .withColumn("status", status)
        .withColumns(
            {
                "new_id": F.expr("IF(status = 'loaded', new_id, NULL)"),
                "shift_log_id": F.expr("IF(status = 'loaded', shift_log_id, NULL)"),
                "reasons": F.expr(
                    f"IF(status = 'no_shift', array('{MISSING_SHIFT_REASON}'), reasons)"
                ),
            }
        )
        .drop("parent")
    )


def stage_logs(tables: Tables, warehouse: Warehouse) -> None:
    """Copy any missing log tables into the warehouse."""
    snapshot = warehouse.snapshot()
    if not all(log in snapshot for log in LOGS):
        with warehouse.update() as txn:
            copy_missing_tables(txn, tables, LOGS)


def staging_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict: bool = False,
    days_per_commit: int | None = None,
) -> DataFrame:
    """Append the source's inbox to the logs in ``target`` and return each entry's load result.

    Rejected entries are quarantined. With ``strict``, any rejected entry aborts the load.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    stage_logs(tables, warehouse)
    load = InboxLoad(warehouse, tables[LOG_INBOX])
    if strict:
        load.require_all_valid()
    load.commit_all(days_per_commit)
    return load.outcome()


def delete_shifts(
    tables: Tables, warehouse: Warehouse, void_requests: DataFrame
) -> None:
    """Delete the requested shifts and their child rows from all four logs in one transaction.

    Logs missing from the warehouse are copied from ``tables``. Deleted ids are never reused,
    and late-arriving entries for a deleted shift are not loaded.
    """

    def delete_from_log(txn: Transaction, log: Table, ids: DataFrame) -> None:
        max_id = txn.highest_key(log)
        txn.replace_matching(log, ids)
        txn.note_highest_key(log, max_id)

    with scratch_scope(), warehouse.update() as txn:
        source = (
            tables[SHIFT_LOG] if SHIFT_LOG in tables else SHIFT_LOG.empty(txn.spark)
        )
        shifts = (txn.read(SHIFT_LOG) if SHIFT_LOG in txn else source).select(
            "shift_log_id"
        )
        void_lookup = materialize_lookup(
            void_requests.select("shift_log_id").distinct()
        )
        # Filter missing logs while copying them, unless the anti join would need a shuffle.
        filtered_logs = [
            log for log in LOGS if log not in txn and void_lookup.is_broadcast
        ]

        def exclude_voided(df: DataFrame) -> DataFrame:
            return (
                df.join(void_lookup.rows, "shift_log_id", "left_anti")
                if filtered_logs
                else df
            )

        copy_missing_tables(txn, tables, LOGS, exclude_voided)
        # Only tombstone existing shifts, since an unused id may be assigned to a shift later.
        ids = txn.append(
            VOIDED_SHIFTS, shifts.join(void_lookup.rows, "shift_log_id", "left_semi")
        )
        jobs = [
            partial(delete_from_log, txn, log, ids)
            for log in LOGS
            if log not in filtered_logs
        ]
        run_concurrently(warehouse.spark, jobs)


def shift_cascade_delete(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the source's void requests and return the ids of the log rows left in ``target``."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    delete_shifts(tables, warehouse, tables[SHIFT_VOIDS])
    snapshot = warehouse.snapshot()
    return union_with_label(
        "log_name",
        {
            log.name: snapshot.read(log).selectExpr(f"{log.key} row_id", "shift_log_id")
            for log in LOGS
        },
    )
