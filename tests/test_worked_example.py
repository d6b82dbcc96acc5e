"""Check the metrics for nine example shifts against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from floorgauge.audits.logs import shift_time_audit, staging_verification
from floorgauge.audits.reconciliation import fact_reconciliation
from floorgauge.plans.calendar import (
    calendar_days,
    fixed_period,
    planned_breaks,
    shift_calendar,
)
from floorgauge.plans.etl import full_etl
from floorgauge.plans.facts import fact_downtime_event, fact_scrap_event, oee_transform
from floorgauge.plans.imports import import_tiers
from floorgauge.plans.summaries import (
    downtime_summary,
    production_summary,
    quality_summary,
)
from floorgauge.reports.causes import downtime_pareto, scrap_pareto
from floorgauge.reports.dashboard import dashboard_refresh, dashboard_visuals
from floorgauge.reports.effectiveness import kpi_cards, oee_by_machine, oee_by_tier
from floorgauge.reports.slices import open_slice
from floorgauge.sources.model import LOGS, PRODUCTION_LOG
from floorgauge.sources.tables import open_tables
from tests.compare import assert_same_rows, lines
from tests.plants import build_master_data, utc, build_worked_example


@pytest.fixture(scope="module")
def stored(spark, example, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    full_etl(spark, example, warehouse_dir)
    import_tiers(spark, example, warehouse_dir)
    return warehouse_dir


def test_downtime_seconds_per_shift(spark, example):
    assert lines(shift_time_audit(spark, example)) == [
        "1 M1 SHIFT_1 2026-02-01 28800 1800 3600",
        "2 M1 SHIFT_2 2026-02-01 28800 0 0",
        "3 M1 SHIFT_3 2026-02-28 28800 0 3600",
        "4 M1 SHIFT_1 2026-03-01 28800 0 28800",
        "5 M2 SHIFT_1 2026-03-01 28800 0 36000",
        "6 M2 SHIFT_2 2026-03-01 28800 32400 0",
        "7 M2 SHIFT_3 2026-03-01 28800 0 0.2",
        "8 MX SHIFT_1 2026-03-02 28800 0 900",
        "9 M2 SHIFT_1 2026-03-02 28800 0 600",
    ]
    assert lines(downtime_summary(spark, example)) == [
        *("1 1800 3600", "3 0 3600", "4 0 28800", "5 0 36000"),
        *("6 32400 0", "7 0 0.2", "8 0 900", "9 0 600"),
    ]


def test_pieces_per_shift_and_product(spark, example):
    assert lines(production_summary(spark, example)) == [
        *(
            "1 P1 18 1 1200 1200",
            "2 P2 12 2 2000 4000",
            "3 P1 18 1 600 600",
            "3 P2 12 2 400 800",
        ),
        *(
            "5 P1 18 1 100 100",
            "6 P1 18 1 0 0",
            "7 P1 20 2 800 1100",
            "8 P1 18 1 1000 1000",
        ),
        *("9 P1 18 1 1400 1400", "9 PX 10 1 50 50"),
    ]
    assert lines(quality_summary(spark, example)) == [
        *("1 P1 1171 29", "2 P2 3900 100", "3 P1 588 12", "4 P1 0 7"),
        *("5 P1 100 0", "7 P1 900 100", "9 P1 57 743"),
    ]


def test_shift_calendar_and_planned_breaks(spark, tmp_path):
    plant = build_master_data()
    short_shift, duplicate_shift = (
        plant.shift("2026-02-28", 3, "M1") for _ in range(2)
    )
    short_shift["shift_end_time"] = utc("2026-02-28 23:00")
    for _ in range(2):
        plant.stop(duplicate_shift, 0, 60, "MEAL_PAUSE")
    plant.stop(
        plant.shift("2026-02-28", 1, "m2"), 14400, 1800, "meal_pause", planned=True
    )
    source = plant.save(tmp_path)
    assert lines(shift_calendar(spark, source)) == [
        "2026-02-28 M1 SHIFT_1 02-28T06:00 02-28T14:00 0",
        "2026-02-28 M1 SHIFT_2 02-28T14:00 02-28T22:00 0",
        "2026-02-28 M1 SHIFT_3 02-28T22:00 03-01T06:00 2",
        "2026-02-28 M2 SHIFT_1 02-28T06:00 02-28T14:00 0",
        "2026-02-28 M2 SHIFT_2 02-28T14:00 02-28T22:00 0",
        "2026-02-28 M2 SHIFT_3 02-28T22:00 03-01T06:00 0",
    ]
    assert lines(planned_breaks(spark, source)) == [
        "1 03-01T02:00 03-01T02:30 True MEAL_PAUSE False",
        "2 03-01T02:00 03-01T02:30 True MEAL_PAUSE True",
        "3 02-28T10:00 02-28T10:30 True MEAL_PAUSE False",
    ]


def test_oee_per_shift_and_product(spark, example):
    oee_df = oee_transform(spark, example).select(
        "shift_log_id",
        "product_key",
        "planned_production_time_sec",
        "operating_time_sec",
        "total_pieces",
        "availability_pct",
        "performance_pct",
        "quality_pct",
        "oee_pct",
    )
    assert [" ".join(map(str, row)) for row in sorted(oee_df.collect())] == [
        "1 1 27000.00 23400.00 1200 0.8667 0.9231 0.9758 0.7807",
        "2 2 28800.00 28800.00 4000 1.0000 1.0000 0.9750 0.9750",
        "3 1 28800.00 25200.00 600 0.8750 0.4286 0.9800 0.3675",
        "3 2 28800.00 25200.00 800 0.8750 0.3810 0.0000 0.0000",
        "5 1 28800.00 0.00 100 0.0000 0.0000 1.0000 0.0000",
        "6 1 -3600.00 0.00 0 0.0000 0.0000 0.0000 0.0000",
        "7 1 28800.00 28799.80 1100 1.0000 0.7639 0.9000 0.6875",
        # Quality (57/800) is an exact rounding tie. Multiplying the rounded factors would give an OEE of 0.0624.
        "9 1 28800.00 28200.00 1400 0.9792 0.8936 0.0713 0.0623",
    ]


def test_missing_cycle_time_falls_back_to_standard(spark, example, tmp_path):
    plant = build_worked_example()
    plant.rows[PRODUCTION_LOG][0]["ideal_cycle_time_sec"] = None
    assert_same_rows(
        oee_transform(spark, plant.save(tmp_path)), oee_transform(spark, example)
    )


def test_means_are_unweighted_and_include_zeros(spark, example):
    overall_kpis = kpi_cards(spark, example).first()
    assert list(overall_kpis) == pytest.approx(
        [8, 0.6995, 0.5488, 0.6128, 0.3591], abs=5e-5
    )
    machine_rows = oee_by_machine(spark, example).orderBy("oee_rank").collect()
    assert [row.machine_code for row in machine_rows] == ["M1", "M2"]
    assert [row.avg_oee for row in machine_rows] == pytest.approx([0.5308, 0.18745])


def test_event_facts(spark, example):
    downtime_events = fact_downtime_event(spark, example).collect()
    assert len(downtime_events) == 8
    after_midnight_event = next(
        event for event in downtime_events if event.reason_key == 3
    )
    assert after_midnight_event.date_key == 20260228
    assert min(event.downtime_duration_min for event in downtime_events) == 0

    scrap_events = fact_scrap_event(spark, example).collect()
    assert (len(scrap_events), sum(event.scrap_pieces for event in scrap_events)) == (
        6,
        979,
    )
    assert (
        dict(staging_verification(spark, example).collect())["orphan_quality_rows"] == 1
    )


def test_pareto_reports(spark, example):
    def collect_ranking(report, metric_col):
        reasons_df = (
            report(spark, example).filter("level = 'reason'").orderBy("pareto_rank")
        )
        return [
            (row.cause, row[metric_col], round(row.running_share, 4))
            for row in reasons_df.collect()
        ]

    assert collect_ranking(downtime_pareto, "minutes") == [
        ("JAM", Decimal(840), 0.7),
        ("TOOL_SWAP", Decimal(300), 0.95),
        ("NO_RESIN", Decimal(60), 1.0),
        ("FUSE", Decimal(0), 1.0),
    ]
    assert collect_ranking(scrap_pareto, "scrap_pieces") == [
        ("FIN", 772, 0.7886),
        ("SPECK", 100, 0.8907),
        ("VOID", 100, 0.9928),
        ("BENT", 7, 1.0),
    ]


def test_calendar_follows_iso_weeks(spark):
    calendar_df = calendar_days(fixed_period(spark, date(2026, 2, 1), date(2027, 1, 1)))
    selected_days_df = calendar_df.filter(
        "date_key IN (20260201, 20260731, 20270101)"
    ).orderBy("date_key")
    columns = [
        "day_of_week",
        "day_name",
        "week_of_year",
        "year",
        "month_year",
        "is_weekend",
    ]
    assert [tuple(row) for row in selected_days_df.select(*columns).collect()] == [
        (7, "Sunday", 5, 2026, "02-2026", True),
        (5, "Friday", 31, 2026, "07-2026", False),
        (5, "Friday", 53, 2027, "01-2027", False),
    ]


@pytest.mark.parametrize(
    ("selection", "fact_rows"),
    [
        ({}, 8),
        ({"plants": ["B"]}, 4),
        ({"months": [202602]}, 4),
        ({"machines": ["M1", "M1", "MX"]}, 4),
        ({"plants": ["B"], "months": [202602]}, 0),
        ({"machines": []}, 0),
        ({"months": []}, 0),
    ],
)
def test_slice_filters_fact_rows(spark, example, stored, selection, fact_rows):
    for source in (example, stored):
        assert (
            kpi_cards(spark, open_slice(spark, source, **selection)).first()[0]
            == fact_rows
        )


@pytest.mark.parametrize(
    "report",
    [dashboard_visuals, dashboard_refresh, oee_by_tier, downtime_pareto, scrap_pareto],
)
def test_reports_match_for_stored_and_derived_facts(spark, example, stored, report):
    assert_same_rows(report(spark, stored), report(spark, example))
    march_reports = (
        report(spark, open_slice(spark, source, months=[202603]))
        for source in (stored, example)
    )
    assert_same_rows(*march_reports)


def test_reconciliation_matches_for_stored_and_derived_facts(spark, example, stored):
    source_tables = open_tables(spark, example)
    combined_tables = open_tables(spark, stored).with_views(
        {log: source_tables[log] for log in LOGS}
    )
    assert_same_rows(
        fact_reconciliation(spark, combined_tables), fact_reconciliation(spark, example)
    )
