"""Streaming validation of incoming log entries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorgauge.operators.combine import run_concurrently, union_by_name
from floorgauge.operators.selection import KeySelection
from floorgauge.plans.inbox import LOG_QUARANTINE, validate_log_entries
from floorgauge.sources.model import LOG_INBOX
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import Table
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables
from floorgauge.sources.warehouse import Transaction, Snapshot
from floorgauge.streaming.runner import StreamJob

ACCEPTED_ENTRIES = UpsertTable(Table("accepted_entries", LOG_INBOX.fields), "entry_id")
QUARANTINED_ENTRIES = UpsertTable(
    Table("quarantined_entries", LOG_QUARANTINE.fields), "entry_id"
)


def _route_entries(draft: Transaction, batch: DataFrame, _static: Tables) -> None:
    """Route new entries to the accepted or quarantine table.

    Duplicates get the same validation result, so each output is deduplicated only against itself.
    """
    entries_df = materialize(validate_log_entries(batch))
    batch_keys = KeySelection(entries_df, "entry_id")

    def insert_new(output: UpsertTable, predicate: str) -> None:
        existing_df = output.read(draft, batch_keys)
        output.revise(
            draft,
            entries_df.filter(predicate).join(existing_df, "entry_id", "left_anti"),
        )

    routes = {
        ACCEPTED_ENTRIES: "size(reasons) = 0",
        QUARANTINED_ENTRIES: "size(reasons) > 0",
    }
    run_concurrently(
        draft.spark, [partial(insert_new, *route) for route in routes.items()]
    )


INBOX_VALIDATION = StreamJob(
    "inbox_validation", (LOG_INBOX,), lambda tables: tables[LOG_INBOX], _route_entries
)


def entry_destinations(stored: Snapshot) -> DataFrame:
    """Return each entry's destination and number of failed checks."""
    return union_by_name(
        [
            ACCEPTED_ENTRIES.read(stored).selectExpr(
                "entry_id", "log_name", "0 AS violations", "'accepted' AS destination"
            ),
            QUARANTINED_ENTRIES.read(stored).selectExpr(
                "entry_id",
                "log_name",
                "size(reasons) AS violations",
                "'quarantine' AS destination",
            ),
        ]
    )


def stream_inbox_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the inbox as a stream and return the final ``entry_destinations``."""
    return entry_destinations(INBOX_VALIDATION.replay(spark, source))
