"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from floorgauge.audits.reconciliation import fact_reconciliation
from floorgauge.plans.calendar import shift_calendar
from floorgauge.plans.facts import oee_transform
from floorgauge.plans.staging import InboxLoad
from floorgauge.reports import slices
from floorgauge.reports.causes import downtime_pareto, pareto_top_share, scrap_pareto
from floorgauge.reports.downtime import line_concurrent_stops
from floorgauge.reports.effectiveness import best_machines_per_product, oee_by_machine
from floorgauge.reports.monthly import aggregate_monthly_totals
from floorgauge.reports.trends import oee_monthly_trend
from floorgauge.sources.model import LOG_INBOX
from floorgauge.sources.tables import open_tables
from floorgauge.sources.warehouse import Warehouse


@pytest.fixture
def plan(spark, example, capsys):
    """Return a function that explains a query with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(session, example).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan_text):
    keys = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan_text)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.mark.parametrize(
    "query",
    [
        oee_transform,
        oee_by_machine,
        oee_monthly_trend,
        pareto_top_share,
        shift_calendar,
    ],
)
def test_no_cross_joins_forced_broadcasts_or_python_udfs(plan, query):
    assert not re.search("Cartesian|Broadcast|Python|Pandas|Arrow", plan(query))


def test_oee_transform_scans_each_table_once_and_prunes_columns(plan):
    schemas = re.findall(r"ReadSchema: (.*)", plan(oee_transform))
    assert len(schemas) == 6
    assert not re.search(
        "remarks|created_at|reason_code|operator_id|_name", " ".join(schemas)
    )


def test_oee_transform_shuffles_by_shift_once_per_input(plan):
    assert get_shuffle_keys(plan(oee_transform)).count("shift_log_id") == 3


def test_production_and_quality_logs_share_one_shuffle_by_product(plan):
    assert (
        get_shuffle_keys(plan(oee_transform)).count("shift_log_id, product_code") == 1
    )


def dashboard_totals(spark, source):
    return aggregate_monthly_totals(spark, open_tables(spark, source))


@pytest.mark.parametrize("query", [dashboard_totals, fact_reconciliation])
def test_fact_totals_scan_each_log_once(plan, query):
    plan_text = plan(query)
    assert len(re.findall(r"ReadSchema: .*shift_log_id", plan_text)) == 4
    assert get_shuffle_keys(plan_text).count("shift_log_id") == 3


@pytest.mark.parametrize("query", [downtime_pareto, scrap_pareto])
def test_pareto_report_does_not_shuffle_events_by_shift(spark, example, capsys, query):
    query(spark, example).explain("formatted")
    plan_text = capsys.readouterr().out
    assert "machine_code" not in plan_text and "shift_log_id" not in get_shuffle_keys(
        plan_text
    )


def test_inbox_entries_exclude_text_payload_columns(spark, awkward, tmp_path):
    load = InboxLoad(Warehouse(spark, tmp_path), open_tables(spark, awkward)[LOG_INBOX])
    string_columns = [name for name, dtype in load.entries.dtypes if dtype == "string"]
    assert string_columns == ["log_name", "status"]


def test_month_filter_is_pushed_down_to_shift_scan(spark, example, capsys, monkeypatch):
    monkeypatch.setattr(slices, "materialize", lambda df: df.explain("formatted") or df)
    slices.open_slice(spark, example, months=[202602])
    assert "LessThanOrEqual(shift_date,2026-02-28)" in capsys.readouterr().out


def test_filters_are_pushed_down_to_scans(plan):
    assert "Not(EqualTo(is_planned,true))" in plan(downtime_pareto)
    assert "GreaterThan(scrap_pieces,0)" in plan(scrap_pareto)


def test_top_machines_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 3, Partial", plan(best_machines_per_product))


def test_machine_ranking_avoids_single_partition(plan):
    assert "SinglePartition" not in plan(oee_by_machine)


def test_line_periods_share_one_shuffle(plan):
    assert (
        sum(
            "line_name" in keys
            for keys in get_shuffle_keys(plan(line_concurrent_stops))
        )
        == 1
    )
