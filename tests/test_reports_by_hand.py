"""Test reports against hand-computed results for five shifts with round numbers and many ties."""

from datetime import date

import pytest

from floorgauge.reports import effectiveness
from floorgauge.reports.causes import maintenance_priority, pareto_top_share
from floorgauge.reports.trends import oee_monthly_trend
from floorgauge.sources.model import DIM_PRODUCT, MACHINE_TIERS
from tests.compare import lines
from tests.plants import build_master_data


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    plant = build_master_data()
    plant.machine("M3", "A", "W1", "L2")
    plant.machine("M4", "B", "W1", "L1")
    plant.machine("idle", "C")
    plant.rows[DIM_PRODUCT][1]["product_name"] = "P1"
    tied_stops = {"NO_RESIN": 120, "FUSE": 120}
    # Trailing comments list each shift's availability, performance and quality.
    shifts = [
        ("2025-12-31", 1, "M1", "P1", {"JAM": 240}, 400, 0, None),  # 0.5, 0.5, 1
        ("2026-02-01", 2, "M1", "P2", {}, 1600, 0, None),  # 1, 1, 1
        ("2026-02-01", 1, "M2", "P1", {}, 800, 50, "VOID"),  # 1, 0.5, 0.5
        ("2026-02-01", 1, "M3", "P1", tied_stops, 800, 50, "FIN"),  # 0.5, 1, 0.5
        ("2026-02-02", 2, "M4", "P1", {}, 1600, 10, "BENT"),  # 1, 1, 0.9
    ]
    for day, shift_number, machine, product, stops, strokes, scrap, defect in shifts:
        shift = plant.shift(day, shift_number, machine)
        for reason, minutes in stops.items():
            plant.stop(shift, 0, 60 * minutes, reason)
        plant.run(shift, product, strokes)
        plant.count(shift, product, 100 - scrap, scrap, defect)
    ratings = [
        *[
            ("M1", "lead", date(2026, 1, 1)),
            ("M1", "watch", None),
            ("M1", None, date(2026, 3, 1)),
        ],
        *[("M2", "watch", date(2026, 1, 1)), ("M2", "steady", date(2026, 1, 1))],
        *[("M3", "steady", None), ("M3", "steady", None), ("m4", "lead", None)],
    ]
    for rating in ratings:
        plant.add(MACHINE_TIERS, *rating)
    return plant.save(tmp_path_factory.mktemp("round"))


def test_means_per_shift_type(spark, source):
    assert lines(effectiveness.oee_by_shift(spark, source)) == [
        "SHIFT_1 3 0.6667 0.6667 0.6667 0.25",
        "SHIFT_2 2 1 1 0.95 0.95",
    ]


def test_products_with_same_name_are_not_merged(spark, source):
    assert lines(effectiveness.oee_by_product(spark, source)) == [
        "P1 P1 None 4 0.75 0.75 0.725 0.4125",
        "P2 P1 None 1 1 1 1 1",
    ]


def test_each_trend_starts_in_its_own_first_month(spark, source):
    assert lines(oee_monthly_trend(spark, source)) == [
        "all all 202512 12-2025 1 0.25 0",
        "all all 202602 02-2026 4 0.6 0.35",
        "machine M1 202512 12-2025 1 0.25 0",
        "machine M1 202602 02-2026 1 1 0.75",
        "machine M2 202602 02-2026 1 0.25 0",
        "machine M3 202602 02-2026 1 0.25 0",
        "machine M4 202602 02-2026 1 0.9 0",
        "product P1 202512 12-2025 1 0.25 0",
        "product P1 202602 02-2026 3 0.4667 0.2167",
        "product P2 202602 02-2026 1 1 0",
        "shift SHIFT_1 202512 12-2025 1 0.25 0",
        "shift SHIFT_1 202602 02-2026 2 0.25 0",
        "shift SHIFT_2 202602 02-2026 2 0.95 0",
    ]


def test_tier_uses_latest_rating(spark, source):
    assert lines(effectiveness.oee_by_tier(spark, source)) == [
        "lead 1 2 0.75 0.75 1 0.625 0.275",
        "steady 2 2 0.75 0.75 0.5 0.25 0.65",
        "unrated 1 1 1 1 0.9 0.9 0",
    ]


def test_pareto_breaks_ties_by_lowest_code(spark, source):
    assert lines(pareto_top_share(spark, source)) == [
        "downtime M1 JAM None 1",
        "downtime M3 FUSE NO_RESIN 1",
        "downtime None JAM FUSE 0.75",
        "scrap M2 VOID None 1",
        "scrap M3 FIN None 1",
        "scrap M4 BENT None 1",
        "scrap None FIN VOID 0.9091",
    ]


def test_weakest_factor_breaks_ties_by_factor_order(spark, source):
    assert lines(effectiveness.weakest_factor(spark, source)) == [
        "M1 2 0.75 0.75 1 0.625 availability",
        "M2 1 1 0.5 0.5 0.25 performance",
        "M3 1 0.5 1 0.5 0.25 availability",
        "M4 1 1 1 0.9 0.9 quality",
    ]


def test_maintenance_priority_ranks_lowest_oee_first(spark, source):
    assert lines(maintenance_priority(spark, source)) == [
        "M1 0.625 0.225 3 JAM 240",
        "M2 0.25 0.6 1 None None",
        "M3 0.25 0.6 2 FUSE 120",
        "M4 0.9 0 4 None None",
    ]


def test_plant_drilldown_averages_fact_rows_at_each_level(spark, source):
    hierarchy = "plant_name", "workshop_name", "line_name", "machine_code"
    drilldown = effectiveness.plant_drilldown(spark, source)
    assert lines(drilldown, "level", *hierarchy, "fact_rows", "avg_oee") == [
        "line A W1 L1 None 2 0.625",
        "line A W1 L2 None 1 0.25",
        "line B W1 L1 None 1 0.9",
        "line B W2 L2 None 1 0.25",
        "machine A W1 L1 M1 2 0.625",
        "machine A W1 L2 M3 1 0.25",
        "machine B W1 L1 M4 1 0.9",
        "machine B W2 L2 M2 1 0.25",
        "plant A None None None 3 0.5",
        "plant B None None None 2 0.575",
        "workshop A W1 None None 3 0.5",
        "workshop B W1 None None 1 0.9",
        "workshop B W2 None None 1 0.25",
    ]
