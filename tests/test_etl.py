"""Tests for refreshing a warehouse that is already loaded with the worked example."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from floorgauge.operators.constraints import enforce_constraints
from floorgauge.plans.etl import OEE_REJECTS, control_totals, refresh_facts
from floorgauge.plans.exports import star_export
from floorgauge.plans.facts import fact_downtime_event, oee_transform
from floorgauge.plans.incremental import catch_up_oee
from floorgauge.plans.rehearsals import oee_fact_upsert
from floorgauge.sources.model import (
    DIM_DATE,
    DIM_MACHINE,
    DIM_SCRAP_REASON,
    FACT_OEE,
    FACT_SCRAP,
    FACTS,
)
from floorgauge.sources.schema import ConstraintError
from floorgauge.sources.tables import open_tables
from floorgauge.sources.warehouse import Warehouse
from floorgauge.streaming.oee import OEE_UPSERT
from tests.compare import assert_same_rows, lines
from tests.plants import utc, build_worked_example


@pytest.fixture(scope="module")
def first_load(spark, example, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    refresh_facts(
        open_tables(spark, example), Warehouse(spark, root), loaded_at=utc("2026-04-01")
    )
    return root


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    return Warehouse(spark, shutil.copytree(first_load, tmp_path / "warehouse"))


@pytest.fixture
def reload(spark, warehouse, tmp_path):
    def run_refresh(plant, **options):
        return refresh_facts(
            open_tables(spark, plant.save(tmp_path)), warehouse, **options
        )

    return run_refresh


def read_stored_oee(warehouse, version=None):
    rows = warehouse.snapshot(version).read(FACT_OEE).collect()
    return {(row.shift_log_id, row.product_key): row for row in rows}


def test_rerun_only_updates_load_timestamp(warehouse, reload):
    row_counts = reload(build_worked_example())
    assert row_counts == {
        "fact_oee_summary": 8,
        "fact_downtime_event": 8,
        "fact_scrap_event": 6,
    }
    for fact in FACTS:
        before_df, after_df = (
            warehouse.snapshot(version).read(fact) for version in (1, 2)
        )
        assert_same_rows(after_df, before_df, ignoring=["created_at"])
        assert after_df.select(fact.key).distinct().count() == row_counts[fact.name]
    assert (
        read_stored_oee(warehouse)[1, 1].created_at
        > read_stored_oee(warehouse, 1)[1, 1].created_at
    )


def test_upsert_updates_row_for_late_count_and_inserts_new_shift_with_new_id(
    warehouse, reload
):
    plant = build_worked_example()
    plant.count(plant.find_shift(3), "P2", 800, 0)
    plant.run(plant.shift("2026-04-01", 1, "M1"), "P1", 10)
    reload(plant)
    before = read_stored_oee(warehouse, 1)
    after = read_stored_oee(warehouse)
    assert (after[3, 2].quality_pct, after[3, 2].oee_pct) == (1, Decimal("0.3333"))
    assert after[3, 2].fact_id == before[3, 2].fact_id
    assert after[10, 1].fact_id > max(row.fact_id for row in before.values())


def test_deleted_shift_is_removed_from_event_facts_but_retained_in_oee_fact(
    warehouse, reload
):
    plant = build_worked_example()
    plant.remove_shift(1)
    assert reload(plant) == {
        "fact_oee_summary": 8,
        "fact_downtime_event": 6,
        "fact_scrap_event": 5,
    }
    assert read_stored_oee(warehouse)[1, 1] == read_stored_oee(warehouse, 1)[1, 1]


def test_reentered_shift_keeps_original_id_in_oee_fact(warehouse, reload):
    plant = build_worked_example()
    plant.count(plant.copy_shift(1), "P1", 0, 1200)
    plant.remove_shift(1)
    reload(plant)
    assert read_stored_oee(warehouse).keys() == read_stored_oee(warehouse, 1).keys()
    assert read_stored_oee(warehouse)[1, 1].scrap_pieces == 1229


def test_duplicate_grain_is_rejected_or_fails_strict_load(warehouse, reload):
    plant = build_worked_example()
    plant.copy_shift(1)
    with pytest.raises(ConstraintError, match="repeated:grain"):
        reload(plant, strict=True)
    assert warehouse.latest_version() == 1

    reload(plant)
    assert read_stored_oee(warehouse)[1, 1] == read_stored_oee(warehouse, 1)[1, 1]
    rejects = warehouse.snapshot().read(OEE_REJECTS).collect()
    assert sorted(row.shift_log_id for row in rejects) == [1, 10]


def test_duration_overflow_fails_load(warehouse, reload):
    plant = build_worked_example()
    plant.stop(plant.find_shift(4), 0, 60_000_000, "JAM")
    with pytest.raises(ConstraintError, match="downtime_duration_min"):
        reload(plant)
    assert warehouse.latest_version() == 1


def test_failure_in_last_fact_rolls_back_all_facts(spark, warehouse, tmp_path):
    plant = build_worked_example()
    plant.stop(plant.find_shift(2), 0, 600, "JAM")
    plant.count(plant.find_shift(2), "P2", 0, 1, "NEW")
    tables = open_tables(spark, plant.save(tmp_path))
    null_key_dim_df = tables[DIM_SCRAP_REASON].union(
        spark.createDataFrame([(None, "NEW", "New", "Tool")], DIM_SCRAP_REASON.ddl)
    )
    with pytest.raises(ConstraintError, match="fact_scrap_event"):
        refresh_facts(tables.with_views({DIM_SCRAP_REASON: null_key_dim_df}), warehouse)
    assert_same_rows(
        control_totals(warehouse.snapshot()), control_totals(warehouse.snapshot(1))
    )
    assert (
        refresh_facts(tables, Warehouse(spark, warehouse.root))["fact_downtime_event"]
        == 9
    )


def test_dimension_members_are_never_dropped_or_rekeyed(warehouse, reload):
    plant = build_worked_example()
    del plant.rows[DIM_MACHINE][1]
    assert reload(plant)["fact_downtime_event"] == 8

    plant.rows[DIM_MACHINE][0]["machine_key"] = 2
    with pytest.raises(ConstraintError, match="repeated:machine_key"):
        reload(plant)


def test_all_constraint_types_are_enforced(spark, first_load):
    rows = [
        (1, 20260201, 1, 1, 1, "SHIFT_1", 5),
        (2, 20260401, 9, 1, 1, "SHIFT_1", 5),
        (3, 20260201, 1, None, 1, "THE LONG NIGHT", 0),
    ]
    dimensions = open_tables(spark, first_load)
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(
            spark.createDataFrame(rows, FACT_SCRAP.ddl), FACT_SCRAP, dimensions
        )
    assert exc_info.value.violations == {
        "missing:product_key": 1,
        "oversized:shift_type": 1,
        "rule:shift_type": 1,
        "rule:scrap_pieces": 1,
        "unknown_key:date_key": 1,
        "unknown_key:machine_key": 1,
    }


def test_rejects_from_earlier_loads_are_retained(warehouse, reload):
    for shift_log_id, load_date in [
        (1, "2026-04-02"),
        (2, "2026-04-03"),
        (2, "2026-04-03"),
    ]:
        plant = build_worked_example()
        plant.copy_shift(shift_log_id)
        reload(plant, facts=[FACT_OEE], loaded_at=utc(load_date))
    assert lines(
        warehouse.snapshot().read(OEE_REJECTS), "rejected_at", "shift_log_id"
    ) == [
        "04-02T00:00 1",
        "04-02T00:00 10",
        "04-03T00:00 10",
        "04-03T00:00 2",
    ]


def test_dry_run_upsert_supports_strict_mode(spark, tmp_path):
    plant = build_worked_example()
    plant.copy_shift(1)
    with pytest.raises(ConstraintError, match="repeated:grain"):
        oee_fact_upsert(spark, plant.save(tmp_path), strict=True)


def test_out_of_range_date_fails_load_without_extending_date_dimension(
    warehouse, reload
):
    plant = build_worked_example()
    plant.run(plant.shift("2062-03-01", 1, "M1"), "P1", 10)
    with pytest.raises(ConstraintError, match="unknown_key:date_key"):
        reload(plant, period=(date(2026, 2, 1), date(2026, 3, 31)))
    assert warehouse.snapshot().read(DIM_DATE).count() == 28 + 31
    assert read_stored_oee(warehouse) == read_stored_oee(warehouse, 1)


@pytest.fixture(scope="module")
def mistyped_year(tmp_path_factory):
    plant = build_worked_example()
    plant.stop(plant.find_shift(1), 0, 10**8, "JAM")
    return plant.save(tmp_path_factory.mktemp("mistyped"))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (oee_transform, "unplanned_downtime_sec"),
        (fact_downtime_event, "downtime_duration_min"),
    ],
)
def test_numeric_overflow_raises_instead_of_returning_null(
    spark, mistyped_year, query, column
):
    with pytest.raises(SparkRuntimeException, match=f"{column} cannot hold the value"):
        query(spark, mistyped_year).collect()


def stream_one_batch(spark, source, target):
    batch_df = OEE_UPSERT.transform(open_tables(spark, source))
    OEE_UPSERT.commit(Warehouse(spark, target), source, batch_df, 0)


@pytest.mark.parametrize("job", [star_export, catch_up_oee, stream_one_batch])
def test_jobs_commit_nothing_on_numeric_overflow(spark, mistyped_year, tmp_path, job):
    with pytest.raises(ConstraintError, match="oversized:unplanned_downtime_sec"):
        job(spark, mistyped_year, tmp_path)
    assert Warehouse(spark, tmp_path).latest_version() == 0
