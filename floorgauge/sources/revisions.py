"""Merge-on-read warehouse tables, where write cost is proportional to the size of the change.

Late-arriving entries span the whole history, so overwriting the affected partitions would rewrite
nearly everything. Instead, each revision appends its new rows and writes tombstones for the keys
it replaces or deletes. Reads filter out the older rows with those keys.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.operators.combine import run_concurrently, union_by_name
from floorgauge.operators.selection import KeySelection
from floorgauge.sources.schema import Field, Table
from floorgauge.sources.warehouse import Transaction, Snapshot

# Tiered compaction: every 16th revision compacts the last 16 into one, every 256th the last 256,
# and so on. This keeps both the directory count and write amplification low.
FOLD = 16

_REVISION_FIELD = Field("revision", "bigint")


class UpsertTable:
    """A table that is upserted by ``key`` and stored sorted by it for fast key lookups."""

    def __init__(self, table: Table, *key: str):
        self.table, self.key = table, list(key)
        make_table = partial(Table, partition=_REVISION_FIELD.name, order=key)
        key_fields = (field for field in table.fields if field.name in key)
        self._rows = make_table(table.name, (*table.fields, _REVISION_FIELD))
        self._withdrawn = make_table(
            f"{table.name}_withdrawn", (*key_fields, _REVISION_FIELD)
        )
        self._mark = f"{table.name}_revisions"

    def revisions(self, snapshot: Snapshot) -> int:
        """Return the number of revisions written to the table."""
        return snapshot.marks.get(self._mark, 0)

    def read(
        self, snapshot: Snapshot, key_filter: KeySelection | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered on leading key columns."""
        return self._present(snapshot, None, key_filter)

    def touched_keys(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return keys whose rows may differ between two snapshots. All other rows are unchanged."""
        new_revisions = range(self.revisions(before) + 1, self.revisions(after) + 1)
        compacted_revisions = before.partitions(self._rows) - after.partitions(
            self._rows
        )
        changed_dfs = [
            after.read(table, new_revisions) for table in (self._rows, self._withdrawn)
        ]
        changed_dfs.append(before.read(self._rows, compacted_revisions))
        return union_by_name(df.select(self.key) for df in changed_dfs).distinct()

    def revise(
        self, txn: Transaction, df: DataFrame, outdated: DataFrame | None = None
    ) -> None:
        """Delete the stored rows whose key appears in ``outdated``, and append ``df``."""
        revision = self.revisions(txn) + 1
        compaction_span = 1
        while revision % (compaction_span * FOLD) == 0:
            compaction_span *= FOLD
        compacted_revisions = range(revision - compaction_span + 1, revision)

        retained_df = self._present(txn, compacted_revisions)
        tombstones_df = txn.read(self._withdrawn, compacted_revisions).select(self.key)
        if outdated is not None:
            retained_df = retained_df.join(outdated, self.key, "left_anti")
            tombstones_df = tombstones_df.union(outdated.select(self.key))
        writes = {self._rows: self.table.conform(df).unionByName(retained_df)}
        if compacted_revisions or outdated is not None:
            # A full compaction leaves no older rows, so the tombstones can be dropped.
            writes[self._withdrawn] = (
                tombstones_df.limit(0) if compaction_span == revision else tombstones_df
            )

        def write_revision(table: Table, output_df: DataFrame) -> None:
            partitioned_df = output_df.repartitionByRange(*self.key)
            txn.replace(
                table,
                partitioned_df.withColumn(_REVISION_FIELD.name, F.lit(revision)),
                compacted_revisions,
            )

        run_concurrently(
            txn.spark, [partial(write_revision, *item) for item in writes.items()]
        )
        txn.marks[self._mark] = revision

    def _present(
        self,
        snapshot: Snapshot,
        revisions: Collection[int] | None,
        key_filter: KeySelection | None = None,
    ) -> DataFrame:
        df, tombstones_df = (
            snapshot.read(table, revisions) for table in (self._rows, self._withdrawn)
        )
        if key_filter is not None:
            df, tombstones_df = key_filter.pick(df), key_filter.pick(tombstones_df)
        join_conditions = [df[name] == tombstones_df[name] for name in self.key]
        join_conditions.append(df.revision < tombstones_df.revision)
        return df.join(tombstones_df, join_conditions, "left_anti").select(
            self.table.columns
        )
