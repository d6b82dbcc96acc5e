"""Test that voids and restatements do not shuffle or rewrite unaffected rows."""

from floorgauge.plans.staging import shift_cascade_delete
from floorgauge.sources import revisions
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.warehouse import Warehouse
from tests.compare import lines
from tests.costs import EVENTS, SHIFTS, measured


def test_cascade_delete_copies_and_filters_logs_in_one_write(shuffling, busy, tmp_path):
    with measured(shuffling) as metrics:
        remaining = shift_cascade_delete(shuffling, busy, tmp_path)
    assert remaining.count() == 2 * (SHIFTS - 1) * (1 + EVENTS // SHIFTS)
    assert metrics.written < 2 * (SHIFTS + EVENTS)
    assert metrics.shuffled < EVENTS / 4


def test_touched_keys_include_all_changes_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FOLD", 3)
    table = revisions.UpsertTable(Table("ids", unconstrained_fields(id="bigint")), "id")
    warehouse = Warehouse(spark, tmp_path)
    for inserted, deleted in [((0, 4), (0, 0)), ((4, 5), (0, 1)), ((5, 6), (1, 2))]:
        with warehouse.update() as txn:
            table.revise(txn, spark.range(*inserted), outdated=spark.range(*deleted))
    first, second, third = map(warehouse.snapshot, (1, 2, 3))
    assert lines(table.touched_keys(first, second)) == ["0", "4"]
    assert lines(table.touched_keys(second, second)) == []
    assert {"1", "5"} <= set(lines(table.touched_keys(second, third)))
