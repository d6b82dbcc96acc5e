"""Tests that incremental fact loads apply every log change at a cost proportional to its size."""

import random
from datetime import date, timedelta

from floorgauge.operators.selection import KeySelection, find_missing_ids
from floorgauge.plans.facts import fact_downtime_event, oee_transform
from floorgauge.plans.history import logs_before
from floorgauge.plans.incremental import (
    CURRENT_OEE,
    CURRENT_STOPS,
    catch_up_oee,
    restate_facts,
)
from floorgauge.sources import revisions
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.tables import open_tables
from floorgauge.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, lines, count_rows_written
from tests.plants import build_master_data, utc, build_worked_example


def test_incremental_loads_match_full_refresh(cramped, awkward, tmp_path):
    tables = open_tables(cramped, awkward)
    cutoff = utc("2026-03-29")
    first_df = catch_up_oee(
        cramped, logs_before(tables, cutoff), tmp_path, as_of=cutoff
    )
    second_df, third_df = (
        catch_up_oee(cramped, tables, tmp_path, as_of=cutoff) for _ in range(2)
    )
    stored_df = CURRENT_OEE.read(Warehouse(cramped, tmp_path).snapshot())
    assert_same_rows(stored_df, oee_transform(cramped, awkward))
    assert (
        first_df.union(second_df).filter("change_type = 'added'").count()
        == stored_df.count()
    )
    assert third_df.isEmpty()


def test_late_rows_in_every_month_rewrite_only_affected_shifts(spark, tmp_path):
    plant = build_master_data()
    target = tmp_path / "warehouse"
    shifts = [
        plant.shift(date(2025, 1, 1) + timedelta(day), 1, "M1") for day in range(365)
    ]
    for shift in shifts:
        shift["created_at"] = shift["shift_end_time"]
        plant.run(shift, "P1", 100, created_at=shift["shift_end_time"])
    catch_up_oee(spark, plant.save(tmp_path), target, as_of=utc("2026-02-01"))
    initial_row_count = count_rows_written(target)

    for shift in shifts[::31]:
        plant.count(shift, "P1", 90, 10, created_at=utc("2026-02-02"))
    source = plant.save(tmp_path)
    assert (
        lines(catch_up_oee(spark, source, target), "change_type") == ["restated"] * 12
    )
    # Expect 12 new rows, 12 delete keys for the rows they replace, and the 4 known codes.
    assert count_rows_written(target) - initial_row_count == 12 + 12 + 4
    stored_df = CURRENT_OEE.read(Warehouse(spark, target).snapshot())
    assert_same_rows(stored_df, oee_transform(spark, source))


def test_new_codes_and_voids_propagate_to_facts_without_new_log_rows(spark, tmp_path):
    plant = build_worked_example()
    target = tmp_path / "warehouse"
    for rows in plant.rows.values():
        for row in rows:
            row["created_at"] = utc("2026-03-03")
    restate_facts(spark, plant.save(tmp_path), target)
    assert catch_up_oee(spark, plant.save(tmp_path), target).isEmpty()

    plant.machine("MX")
    plant.stop_reason("UNLISTED", "Supply")
    plant.remove_shift(1)
    source = plant.save(tmp_path)
    changes_df = catch_up_oee(spark, source, target)
    assert lines(changes_df, "shift_log_id", "change_type") == ["1 removed", "8 added"]
    snapshot = Warehouse(spark, target).snapshot()
    assert_same_rows(CURRENT_OEE.read(snapshot), oee_transform(spark, source))
    id_columns = ["downtime_fact_id", "shift_log_id"]
    assert_same_rows(
        CURRENT_STOPS.read(snapshot), fact_downtime_event(spark, source), id_columns
    )


def test_revisions_apply_upserts_and_deletes_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FOLD", 3)
    table = UpsertTable(
        Table("pairs", unconstrained_fields(id="bigint", value="bigint")), "id"
    )
    warehouse = Warehouse(spark, tmp_path)
    rng = random.Random(1)
    expected = {}
    for revision in range(10):
        deleted_id, *upserted_ids = rng.sample(range(8), 3)
        keys_df = spark.range(8).filter(f"id IN {deleted_id, *upserted_ids}")
        with warehouse.update() as txn:
            new_df = keys_df.filter(f"id != {deleted_id}").selectExpr(
                "id", f"{revision}L AS value"
            )
            table.revise(txn, new_df, outdated=keys_df)
        expected.pop(deleted_id, None)
        expected |= dict.fromkeys(upserted_ids, revision)
        assert sorted(table.read(txn).collect()) == sorted(expected.items())
    partition_dirs = {path.split("/")[-2] for path in table.read(txn).inputFiles()}
    assert partition_dirs == {"part=9", "part=10"}


def test_key_selection_filters_by_key_and_pushes_down_range_predicates(
    spark, tmp_path, capsys
):
    spark.range(-1000, 1000).write.parquet(str(tmp_path / "rows"))
    keys_df = spark.sql(
        "VALUES (-900L), (-900L), (3L), (NULL), (2000000000000L) AS keys(id)"
    )
    selected_df = KeySelection(keys_df, "id").pick(
        spark.read.parquet(str(tmp_path / "rows"))
    )
    assert lines(selected_df) == ["-900", "3"]
    selected_df.explain("formatted")
    assert "GreaterThanOrEqual(id,-900)" in capsys.readouterr().out


def test_finds_missing_ids_at_block_boundaries(spark):
    ids_df = spark.range(-130, 130)
    missing = (-65, -64, -1, 0, 63, 64)
    result_df = find_missing_ids(
        ids_df.union(ids_df), ids_df.filter(f"id NOT IN {missing}"), "id"
    )
    assert sorted(row.id for row in result_df.collect()) == list(missing)
