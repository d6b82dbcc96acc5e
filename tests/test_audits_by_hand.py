"""Boundary tests for each audit, using small hand-written inputs."""

from datetime import date, timedelta
from decimal import Decimal

from floorgauge.audits.entries import check_not_null, check_row_rules, check_type_bounds
from floorgauge.audits.plausibility import (
    doubtful_stops,
    orphan_quality_rows,
    overlapping_shifts,
)
from floorgauge.sources.model import LOG_INBOX
from tests.compare import lines
from tests.plants import INT_MAX, build_master_data, utc, build_worked_example

ZERO_LENGTH_INTERVAL = {"start_time": utc("2026-03-01"), "end_time": utc("2026-03-01")}
REVERSED_INTERVAL = ZERO_LENGTH_INTERVAL | {
    "end_time": utc("2026-03-01") - timedelta.resolution
}


def test_not_null_check_uses_required_columns_of_each_log(spark, tmp_path):
    plant = build_master_data()
    plant.add(LOG_INBOX, 1)
    plant.add(LOG_INBOX, 1)
    plant.add(LOG_INBOX, 2, "Shift_Log")
    plant.add(LOG_INBOX, 3, "shift_log", machine_code="", **ZERO_LENGTH_INTERVAL)
    plant.add(
        LOG_INBOX,
        4,
        "downtime_events",
        3,
        reason_code=" ",
        start_time=utc("2026-03-01"),
    )
    plant.add(LOG_INBOX, 5, "production_log", 3, **ZERO_LENGTH_INTERVAL)
    plant.add(LOG_INBOX, 6, "quality_log", product_code="P1")
    assert lines(check_not_null(spark, plant.save(tmp_path))) == [
        "1 log_name",
        *("3 shift_date", "3 shift_type"),
        *("4 end_time", "4 is_planned"),
        *("5 ideal_cycle_time_sec", "5 product_code"),
        "6 shift_entry_id",
    ]


def test_row_rules_at_boundary_values(spark, tmp_path):
    plant = build_master_data()
    plant.add(LOG_INBOX, 1, "shift_log", shift_type="shift_1", **ZERO_LENGTH_INTERVAL)
    plant.add(LOG_INBOX, 2, "downtime_events", **ZERO_LENGTH_INTERVAL)
    plant.add(LOG_INBOX, 3, "downtime_events", good_pieces=-1, **REVERSED_INTERVAL)
    plant.add(
        LOG_INBOX,
        4,
        "production_log",
        total_strokes=0,
        cavities=1,
        **ZERO_LENGTH_INTERVAL,
    )
    invalid_run = {
        "total_strokes": -1,
        "cavities": 0,
        "ideal_cycle_time_sec": Decimal(0),
    }
    plant.add(LOG_INBOX, 5, "production_log", **invalid_run, **REVERSED_INTERVAL)
    plant.add(LOG_INBOX, 6, "quality_log", good_pieces=0, scrap_pieces=-1)
    plant.add(LOG_INBOX, 7, "quality_log ")
    plant.add(LOG_INBOX, 8)
    assert lines(check_row_rules(spark, plant.save(tmp_path))) == [
        *("1 shift_time", "1 shift_type"),
        "3 downtime_time",
        *("5 cavities", "5 cycle_time", "5 production_time", "5 strokes"),
        "6 scrap_pieces",
        "7 known_log",
    ]


def test_type_bounds_are_inclusive_and_count_code_points(spark, tmp_path):
    plant = build_master_data()
    for excess in (0, 1):
        plant.add(
            LOG_INBOX,
            excess,
            shift_type=" " * (10 + excess),
            machine_code="\U0001f527" * (50 + excess),
            remarks="long " * 5000,
            cavities=INT_MAX + excess,
            good_pieces=-INT_MAX - 1 - excess,
            ideal_cycle_time_sec=Decimal("999999.99") + excess * Decimal("0.01"),
        )
    columns = (
        "cavities",
        "good_pieces",
        "ideal_cycle_time_sec",
        "machine_code",
        "shift_type",
    )
    assert lines(check_type_bounds(spark, plant.save(tmp_path))) == [
        f"1 {c}" for c in columns
    ]


def test_orphan_quality_rows_suggest_product_only_when_unambiguous(spark, tmp_path):
    plant = build_worked_example()
    for shift_log_id in (7, 3):
        plant.count(plant.find_shift(shift_log_id), "p1", 5, 1)
    assert lines(orphan_quality_rows(spark, plant.save(tmp_path))) == [
        "10 3 p1 5 1 None",
        "4 4 P1 0 7 None",
        "9 7 p1 5 1 P1",
    ]


def test_adjacent_shifts_do_not_overlap(spark, tmp_path):
    plant = build_worked_example()
    plant.find_shift(5)["shift_end_time"] += timedelta(hours=9)
    plant.copy_shift(2)
    assert lines(overlapping_shifts(spark, plant.save(tmp_path))) == [
        "10 M1 2026-02-01 2 28800",
        "6 M2 2026-03-01 5 28800",
        "7 M2 2026-03-01 5 3600",
    ]


def test_downtime_exactly_spanning_shift_is_not_flagged(spark, tmp_path):
    plant = build_worked_example()
    plant.stop(plant.find_shift(2), -0.5, 60, "UNLISTED", planned=True)
    plant.stop(plant.find_shift(2), 0, 60, "MEAL_PAUSE")
    assert lines(doubtful_stops(spark, plant.save(tmp_path))) == [
        "12 2 UNLISTED 0.5 False",
        "13 2 MEAL_PAUSE 0 True",
        "7 6 TOOL_SWAP 3600 True",
    ]
