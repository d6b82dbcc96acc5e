"""Tests that every job and report with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from floorgauge.audits import entries, logs, plausibility, reconciliation
from floorgauge.definitions import load_definition
from floorgauge.models import associations, drift
from floorgauge.operators.combine import run_concurrently
from floorgauge.plans import (
    calendar,
    etl,
    exports,
    facts,
    nightly,
    rehearsals,
    repair,
    seeding,
    staging,
    summaries,
)
from floorgauge.reports import (
    causes,
    dashboard,
    downtime,
    effectiveness,
    estimates,
    production,
    trends,
)
from floorgauge.streaming import inbox, oee, quality, stops
from tests.compare import assert_same_rows, run_sql

QUERIES = [
    facts.oee_transform,
    facts.fact_downtime_event,
    facts.fact_scrap_event,
    summaries.downtime_summary,
    summaries.production_summary,
    summaries.quality_summary,
    calendar.dim_date_build,
    calendar.shift_calendar,
    calendar.planned_breaks,
    seeding.dim_machine_seed,
    seeding.dim_product_seed,
    seeding.dim_reasons_seed,
    staging.staging_load,
    staging.shift_cascade_delete,
    etl.full_etl,
    nightly.inbox_to_kpis,
    exports.star_export,
    rehearsals.oee_fact_upsert,
    rehearsals.event_facts_refresh,
    rehearsals.oee_incremental_refresh,
    rehearsals.seed_dimensions,
    rehearsals.staging_load_restart,
    rehearsals.calendar_bounded_load,
    rehearsals.facts_restatement,
    rehearsals.quarantine_replay,
    repair.staging_repair,
    entries.check_not_null,
    entries.check_row_rules,
    entries.check_type_bounds,
    logs.staging_verification,
    logs.shift_time_audit,
    logs.piece_count_reconciliation,
    logs.double_entry_audit,
    logs.late_entry_report,
    plausibility.orphan_quality_rows,
    plausibility.overlapping_shifts,
    plausibility.doubtful_stops,
    reconciliation.fact_reconciliation,
    effectiveness.kpi_cards,
    effectiveness.oee_by_machine,
    effectiveness.oee_by_shift,
    effectiveness.oee_by_product,
    effectiveness.monthly_machine_kpis,
    effectiveness.weakest_factor,
    effectiveness.plant_drilldown,
    effectiveness.oee_by_tier,
    effectiveness.best_machines_per_product,
    effectiveness.operator_scorecard,
    trends.oee_monthly_trend,
    trends.rolling_oee,
    trends.below_target_streaks,
    trends.maintenance_effect,
    causes.downtime_pareto,
    causes.scrap_pareto,
    causes.pareto_top_share,
    causes.maintenance_priority,
    causes.reject_rate_by_defect,
    dashboard.dashboard_slice,
    dashboard.dashboard_refresh,
    downtime.net_downtime,
    downtime.outage_episodes,
    downtime.line_concurrent_stops,
    downtime.mtbf_mttr,
    downtime.hourly_downtime_profile,
    downtime.downtime_by_product,
    production.oee_loss_waterfall,
    production.performance_cap_audit,
    production.changeover_matrix,
    production.product_running_yield,
    estimates.approx_heavy_scrap_sources,
    drift.scrap_drift_cusum,
    associations.stop_defect_associations,
    inbox.stream_inbox_validation,
    oee.stream_oee_upsert,
    stops.stream_downtime_pareto,
    stops.stream_repeat_failures,
    quality.stream_scrap_alerts,
    quality.stream_uninspected_runs,
]

# New surrogate keys can be any unused values; the loader tests validate them separately.
IGNORED_COLUMNS = {
    seeding.dim_machine_seed: ["machine_key"],
    seeding.dim_product_seed: ["product_key"],
    seeding.dim_reasons_seed: ["reason_key"],
    staging.staging_load: ["new_id", "shift_log_id"],
    rehearsals.oee_fact_upsert: ["fact_id"],
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


def compare(query, case, session, folder):
    try:
        expected = run_sql(folder, load_definition(query.__name__))
        assert_same_rows(
            query(session, folder), expected, IGNORED_COLUMNS.get(query, ())
        )
    except Exception as error:
        error.add_note(f"{query.__name__} on {case}")
        raise


@parametrize_queries
def test_matches_sql_definition_on_generated_data(
    query, spark, cramped, awkward, empty
):
    cases = [
        ("awkward rows", spark, awkward),
        ("awkward rows, in a cramped session", cramped, awkward),
        ("empty tables", spark, empty),
    ]
    run_concurrently(spark, [partial(compare, query, *case) for case in cases])


@pytest.fixture(scope="module")
def sample_runs(spark, samples):
    """Run all sample data comparisons concurrently, since a single one leaves most cores idle."""
    case = "the sample tables", spark, samples / "sf0.001"
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query, *case) for query in QUERIES}


@parametrize_queries
def test_matches_sql_definition_on_sample_data(query, sample_runs):
    sample_runs[query].result()
