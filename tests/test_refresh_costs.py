"""Test that a refresh shuffles each event once and merges OEE rows without reshuffling them."""

from datetime import date

import pytest

from floorgauge.operators.constraints import enforce_all
from floorgauge.plans import etl
from floorgauge.sources.model import DIM_DATE, EVENT_FACTS, FACT_OEE
from floorgauge.sources.schema import ConstraintError
from floorgauge.sources.tables import open_tables
from floorgauge.sources.warehouse import Warehouse
from tests.compare import lines
from tests.costs import EVENTS, SHIFTS, measured
from tests.plants import build_master_data


def test_each_event_is_shuffled_once(shuffling, busy, tmp_path):
    tables = open_tables(shuffling, busy)
    warehouse = Warehouse(shuffling, tmp_path)
    with measured(shuffling) as metrics:
        row_counts = etl.refresh_facts(tables, warehouse, EVENT_FACTS)
    assert list(row_counts.values()) == [EVENTS, EVENTS]
    # Without broadcast joins, the downtime reason, product and defect lookups each add a shuffle.
    lookup_shuffle_rows = 3 * EVENTS
    assert metrics.shuffled - lookup_shuffle_rows < 3 * EVENTS


@pytest.mark.parametrize("files", [0, 24])
def test_ids_are_stable_per_grain_across_source_shifts(
    shuffling, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(etl, "MAX_FILES_PER_TASK", files)
    plant = build_master_data()
    warehouse = Warehouse(shuffling, tmp_path / "warehouse")

    def load():
        etl.refresh_facts(
            open_tables(shuffling, plant.save(tmp_path)), warehouse, [FACT_OEE]
        )
        return warehouse.snapshot().read(FACT_OEE)

    for shift_number in (1, 2, 3):
        plant.run(plant.shift("2026-03-01", shift_number, "M1"), "P1", 10)
    plant.run(plant.find_shift(1), "P2", 20)
    before = load()
    plant.run(plant.find_shift(1), "P1", 1)
    plant.run(plant.copy_shift(2), "P1", 2)
    plant.remove_shift(2)
    plant.remove_shift(3)
    after = load()
    id_columns = ["fact_id", "shift_log_id", "product_key"]
    assert lines(after, *id_columns) == lines(before, *id_columns)
    assert lines(after, "shift_log_id", "total_strokes") == [
        "1 11",
        "1 20",
        "2 12",
        "3 10",
    ]


def test_unknown_date_keys_do_not_trigger_second_duplicate_check(spark, busy, tmp_path):
    etl.refresh_facts(open_tables(spark, busy), Warehouse(spark, tmp_path), [FACT_OEE])
    stored = open_tables(spark, tmp_path)
    filtered = stored.with_views(
        {DIM_DATE: stored[DIM_DATE].filter("date_key > 20260301")}
    )
    with measured(spark) as metrics, pytest.raises(ConstraintError) as exc_info:
        enforce_all(filtered, [FACT_OEE])
    assert exc_info.value.violations == {"unknown_key:date_key": 60}
    assert metrics.shuffled < 2 * SHIFTS


def test_load_with_unknown_date_keys_fails_before_writing_facts(spark, busy, tmp_path):
    period = date(2026, 3, 2), date(2026, 3, 5)
    with pytest.raises(ConstraintError) as exc_info:
        etl.refresh_facts(
            open_tables(spark, busy), Warehouse(spark, tmp_path), period=period
        )
    expected = [{"unknown_key:date_key": count} for count in (60, 1200, 1200)]
    assert list(exc_info.value.by_table.values()) == expected
    assert not list(tmp_path.glob("fact_*"))
