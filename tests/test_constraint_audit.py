"""Tests that each constraint type flags invalid rows and passes on valid tables."""

from floorgauge.audits.tables import constraint_audit
from floorgauge.sources.model import DIM_MACHINE, DIM_PRODUCT, SHIFT_LOG
from tests.plants import build_worked_example


def collect_violation_counts(spark, input_dir):
    rows = constraint_audit(spark, input_dir).filter("row_count > 0").collect()
    return {f"{row.table_name} {row.check_name}": row.row_count for row in rows}


def test_valid_tables_report_only_row_counts(spark, example):
    counts = collect_violation_counts(spark, example)
    assert len(counts) == 12 and all(name.endswith(" all_rows") for name in counts)


def test_duplicate_shifts_violate_only_grain_uniqueness(spark, awkward):
    failed_checks = [
        name
        for name in collect_violation_counts(spark, awkward)
        if not name.endswith(" all_rows")
    ]
    assert failed_checks == ["fact_oee_summary repeated:grain"]


def test_duplicate_parent_keys_are_reported_without_child_fan_out(spark, tmp_path):
    plant = build_worked_example()
    plant.add(SHIFT_LOG, **plant.find_shift(7))
    plant.machine("M9")
    plant.add(DIM_MACHINE, **plant.rows[DIM_MACHINE][-1])
    counts = collect_violation_counts(spark, plant.save(tmp_path))
    child_logs = ("downtime_events", "production_log", "quality_log")
    assert [counts[f"{log} all_rows"] for log in child_logs] == [11, 11, 8]
    assert {
        name: count for name, count in counts.items() if "all_rows" not in name
    } == {
        "shift_log repeated:shift_log_id": 2,
        "dim_machine repeated:machine_key": 2,
        "dim_machine repeated:machine_code": 2,
        "fact_oee_summary repeated:grain": 2,
        "fact_downtime_event repeated:downtime_fact_id": 2,
        "fact_scrap_event repeated:scrap_fact_id": 4,
    }


def test_violations_are_counted_per_table_and_check(spark, tmp_path):
    plant = build_worked_example()
    shift = plant.shift("2026-03-02", 2, "M1", operator_id="x" * 51)
    plant.stop(shift, 0, -1, "JAM")
    plant.stop(shift, 0, 10**8 + 1, "JAM")
    plant.run(shift, "P1", 0, "0.00", cavities=0)
    plant.run(shift, None, -1)
    plant.count({"shift_log_id": 99}, "P1", -1, 0)
    plant.count({"shift_log_id": 99}, "P1", 1, 0)
    shift.update(shift_type="NIGHT", shift_end_time=shift["shift_start_time"])
    plant.rows[DIM_PRODUCT][1]["product_name"] = None

    counts = collect_violation_counts(spark, plant.save(tmp_path))
    assert counts["fact_oee_summary all_rows"] == 9
    assert {
        name: count for name, count in counts.items() if "all_rows" not in name
    } == {
        "shift_log oversized:operator_id": 1,
        "shift_log rule:shift_time": 1,
        "shift_log rule:shift_type": 1,
        "downtime_events rule:downtime_time": 1,
        "production_log missing:product_code": 1,
        "production_log rule:strokes": 1,
        "production_log rule:cavities": 1,
        "production_log rule:cycle_time": 1,
        "quality_log rule:good_pieces": 1,
        "quality_log unknown_key:shift_log_id": 2,
        "dim_product missing:product_name": 1,
        "fact_oee_summary oversized:unplanned_downtime_sec": 1,
        "fact_oee_summary rule:shift_type": 1,
        "fact_downtime_event oversized:downtime_duration_min": 1,
        "fact_downtime_event rule:shift_type": 1,
    }
