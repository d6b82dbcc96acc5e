"""Tests for dimension seeding, log appends and deletes, and table imports and exports."""

from collections import Counter

import pytest

from floorgauge.operators.constraints import enforce_constraints
from floorgauge.plans.etl import full_etl
from floorgauge.plans.exports import WIDE_TABLES, star_export
from floorgauge.plans.facts import open_star
from floorgauge.plans.imports import IMPORT_QUARANTINE, import_csv, import_logs
from floorgauge.plans.inbox import LOG_QUARANTINE, MASTER_QUARANTINE
from floorgauge.plans.incremental import restate_facts
from floorgauge.plans.nightly import inbox_to_kpis
from floorgauge.plans.repair import staging_repair
from floorgauge.plans.seeding import dim_machine_seed, seed_all
from floorgauge.plans.staging import (
    LOAD_RECEIPTS,
    InboxLoad,
    shift_cascade_delete,
    staging_load,
)
from floorgauge.sources import scratch
from floorgauge.sources.csv_files import write_csv
from floorgauge.sources.model import (
    CHILD_LOGS,
    DOWNTIME_EVENTS,
    FACTS,
    LOG_INBOX,
    LOGS,
    MASTER_DATA,
    MASTER_INBOX,
    QUALITY_LOG,
    SHIFT_LOG,
    SHIFT_VOIDS,
)
from floorgauge.sources.schema import ConstraintError
from floorgauge.sources.tables import open_tables
from floorgauge.sources.warehouse import ConcurrentUpdateError, Warehouse
from tests.compare import assert_same_rows, lines
from tests.plants import build_master_data, utc, build_worked_example


def add_shift_entry(plant, entry_id, day="2026-03-05", shift_type="SHIFT_1"):
    times = {"start_time": utc(f"{day} 06:00"), "end_time": utc(f"{day} 14:00")}
    plant.add(
        LOG_INBOX,
        entry_id,
        "shift_log",
        None,
        utc(day).date(),
        shift_type,
        "M1",
        **times,
    )


def add_quality_entry(plant, entry_id, shift_entry_id):
    plant.add(
        LOG_INBOX,
        entry_id,
        "quality_log",
        shift_entry_id,
        product_code="P1",
        good_pieces=5,
    )


def load(spark, source, target):
    return {row.entry_id: row for row in staging_load(spark, source, target).collect()}


def test_seeding_preserves_existing_codes_and_inserts_first_valid_entry(
    spark, tmp_path
):
    plant = build_master_data()
    entries = [
        (1, "M1", "new"),
        (2, "M3", None),
        (2, "M3", None),
        (4, "M3", "b"),
        (3, "M3", "a"),
    ]
    for entry_id, code, name in entries:
        plant.add(
            MASTER_INBOX,
            entry_id,
            "machine",
            code,
            name,
            line_name="L",
            workshop_name="W",
        )
    plant.add(MASTER_INBOX, 5, "Machine", "M4")
    plant.add(MASTER_INBOX, 6, "product", "not for this job")

    seeded_df = dim_machine_seed(spark, plant.save(tmp_path), tmp_path / "warehouse")
    assert [tuple(row) for row in seeded_df.orderBy("machine_key").collect()] == [
        (1, "M1", "M1", "L1", "W1", "A", True, False),
        (2, "M2", "M2", "L2", "W2", "B", False, False),
        (3, "M3", "a", "L", "W", "Main plant", True, True),
    ]
    rejected_df = (
        Warehouse(spark, tmp_path / "warehouse").snapshot().read(MASTER_QUARANTINE)
    )
    assert sorted(map(tuple, rejected_df.select("entry_id", "reasons").collect())) == [
        (2, ["missing:display_name"]),
        (5, ["rule:known_dimension"]),
    ]


def test_seeding_assigns_new_surrogate_keys_and_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        seed_all(spark, awkward, tmp_path)
    first, second = (Warehouse(spark, tmp_path).snapshot(version) for version in (1, 2))
    assert_same_rows(
        second.read(MASTER_QUARANTINE), first.read(MASTER_QUARANTINE), ["reasons"]
    )
    for dimension in MASTER_DATA:
        assert_same_rows(second.read(dimension), first.read(dimension))
        existing_rows = set(open_tables(spark, awkward)[dimension].collect())
        stored_rows = second.read(dimension).collect()
        new_keys = [row[0] for row in stored_rows if row not in existing_rows]
        assert len(set(new_keys)) == len(stored_rows) - len(existing_rows) > 0
        assert min(new_keys) > max(row[0] for row in existing_rows)


def test_load_results_match_stored_rows(cramped, awkward, tmp_path):
    results = load(cramped, awkward, tmp_path)
    inputs = open_tables(cramped, awkward)
    outputs = open_tables(cramped, tmp_path)
    parents = dict(inputs[LOG_INBOX].select("entry_id", "shift_entry_id").collect())
    for log in LOGS:
        enforce_constraints(outputs[log], log, outputs)
        max_id = inputs[log].selectExpr(f"max({log.key})").first()[0]
        assert_same_rows(outputs[log].filter(f"{log.key} <= {max_id}"), inputs[log])

        loaded = [
            r
            for r in results.values()
            if r.status == "loaded" and r.log_name == log.name
        ]
        new_df = (
            outputs[log].filter(f"{log.key} > {max_id}").select(log.key, "shift_log_id")
        )
        assert sorted(new_df.collect()) == sorted(
            (row.new_id, row.shift_log_id) for row in loaded
        )
        assert len({row.new_id for row in loaded}) == len(loaded) > 0
        if log in CHILD_LOGS:
            assert all(
                row.shift_log_id == results[parents[row.entry_id]].new_id
                for row in loaded
            )

    quarantined = Warehouse(cramped, tmp_path).snapshot().read(LOG_QUARANTINE).collect()
    rejected = [row for row in results.values() if row.status != "loaded"]
    assert sorted(row.entry_id for row in quarantined) == sorted(
        row.entry_id for row in rejected
    )
    assert all(row.new_id is None and row.shift_log_id is None for row in rejected)


def test_subsequent_batch_appends_only_new_entries(spark, tmp_path):
    target = tmp_path / "warehouse"
    plant = build_worked_example()
    add_shift_entry(plant, 1)
    add_quality_entry(plant, 2, shift_entry_id=1)
    add_quality_entry(plant, 3, shift_entry_id=4)
    first_results = load(spark, plant.save(tmp_path), target)
    assert first_results[3].status == "no_shift"

    del plant.rows[LOG_INBOX][0]
    add_shift_entry(plant, 4, "2026-03-06")
    add_quality_entry(plant, 5, shift_entry_id=1)
    second_results = load(spark, plant.save(tmp_path), target)
    assert second_results[2] == first_results[2]
    assert second_results[3].shift_log_id == second_results[4].new_id
    assert second_results[5].shift_log_id == first_results[1].new_id
    assert (
        open_tables(spark, target)[QUALITY_LOG].count()
        == len(plant.rows[QUALITY_LOG]) + 3
    )
    assert Warehouse(spark, target).snapshot().read(LOG_QUARANTINE).isEmpty()


def test_quarantined_child_is_retried_when_parent_shift_arrives(spark, tmp_path):
    target = tmp_path / "warehouse"
    early = build_master_data()
    late = build_master_data()
    add_quality_entry(early, 2, shift_entry_id=1)
    add_shift_entry(late, 1)
    for plant in (early, late):
        results = load(spark, plant.save(tmp_path), target)
    snapshot = Warehouse(spark, target).snapshot()
    assert lines(snapshot.read(QUALITY_LOG), "shift_log_id") == [str(results[1].new_id)]
    assert snapshot.read(LOG_QUARANTINE).isEmpty()


def test_voided_shift_rejects_late_child_rows_and_is_not_reloaded(spark, tmp_path):
    target = tmp_path / "warehouse"
    plant = build_master_data()
    add_shift_entry(plant, 1)
    add_quality_entry(plant, 2, shift_entry_id=1)
    plant.add(SHIFT_VOIDS, load(spark, plant.save(tmp_path), target)[1].new_id)
    shift_cascade_delete(spark, plant.save(tmp_path), target)

    add_quality_entry(plant, 3, shift_entry_id=1)
    result_df = staging_load(spark, plant.save(tmp_path), target)
    assert lines(result_df, "entry_id", "status") == [
        "1 voided",
        "2 voided",
        "3 no_shift",
    ]
    snapshot = Warehouse(spark, target).snapshot()
    assert all(snapshot.read(log).isEmpty() for log in LOGS)
    assert lines(snapshot.read(LOG_QUARANTINE), "entry_id") == ["3"]


def test_load_cleans_up_scratch_data_except_its_result(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    import_logs(spark, awkward, tmp_path / "warehouse")
    result_df = staging_load(spark, awkward, tmp_path / "warehouse")
    [remaining_dir] = (tmp_path / "scratch").iterdir()
    assert all(remaining_dir.name in path for path in result_df.inputFiles())


@pytest.mark.parametrize("job", [import_logs, restate_facts, staging_repair])
def test_dry_run_result_is_readable_after_scratch_cleanup(spark, example, job):
    assert job(spark, example).collect()


def test_strict_load_appends_nothing_if_any_entry_is_invalid(spark, tmp_path):
    plant = build_worked_example()
    add_shift_entry(plant, 1)
    add_shift_entry(plant, 2, shift_type="shift_1")
    with pytest.raises(ConstraintError, match="rule:shift_type"):
        staging_load(spark, plant.save(tmp_path), tmp_path / "warehouse", strict=True)
    assert open_tables(spark, tmp_path / "warehouse")[SHIFT_LOG].count() == 9


def test_days_are_committed_atomically_in_date_order(spark, tmp_path):
    plant = build_worked_example()
    for day in (7, 5, 6):
        add_shift_entry(plant, day, f"2026-03-0{day}")
        add_quality_entry(plant, 10 + day, shift_entry_id=day)
    staging_load(spark, plant.save(tmp_path), tmp_path / "warehouse", days_per_commit=2)

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    receipts = (
        warehouse.snapshot(version).read(LOAD_RECEIPTS).collect() for version in (2, 3)
    )
    daily_counts = [Counter(row.shift_date.day for row in rows) for rows in receipts]
    assert daily_counts == [{5: 2, 6: 2}, {5: 2, 6: 2, 7: 2}]


def test_concurrent_loads_cannot_commit_same_ids(spark, tmp_path):
    plant = build_master_data()
    add_shift_entry(plant, 1)
    inbox_df = open_tables(spark, plant.save(tmp_path))[LOG_INBOX]
    load1, load2 = (
        InboxLoad(Warehouse(spark, tmp_path / "warehouse"), inbox_df) for _ in range(2)
    )
    load1.commit_all()
    with pytest.raises(ConcurrentUpdateError):
        load2.commit_all()


def test_voiding_cascades_and_ids_are_not_reused(spark, tmp_path):
    target = tmp_path / "warehouse"
    plant = build_worked_example()
    expected = build_worked_example()
    for voided_id in (9, 1):
        plant.add(SHIFT_VOIDS, voided_id)
        expected.remove_shift(voided_id)
        shift_cascade_delete(spark, plant.save(tmp_path), target)
    expected_tables = open_tables(spark, expected.save(tmp_path))
    for log in LOGS:
        assert_same_rows(open_tables(spark, target)[log], expected_tables[log])

    add_shift_entry(plant, 1)
    assert staging_load(spark, plant.save(tmp_path), target).first().new_id > 9


def test_nightly_job_is_idempotent(spark, tmp_path):
    plant = build_worked_example()
    add_shift_entry(plant, 1)
    source = plant.save(tmp_path)
    target = tmp_path / "warehouse"
    first_df, second_df = (
        inbox_to_kpis(spark, source, target, event_facts=True) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    target_tables = open_tables(spark, target)
    assert [target_tables[table].count() for table in (SHIFT_LOG, *FACTS)] == [
        10,
        8,
        8,
        6,
    ]


def test_csv_round_trip_preserves_rows(cramped, awkward, tmp_path):
    source_tables = open_tables(cramped, awkward)
    # Synthetic malformed records: invalid numbers, too few fields and too many fields.
    malformed = [
        "broken,1,P1,1,1,,",
        "7,1,P1",
        "8,1,P1,1,1,,,surplus",
        "9,1,P1,4294967295,1,,",
    ]
    for log in LOGS:
        write_csv(source_tables[log], str(tmp_path / "exports" / log.name))
    csv_lines = [",".join(QUALITY_LOG.columns), *malformed, ""]
    (tmp_path / "exports" / QUALITY_LOG.name / "broken.csv").write_text(
        "\n".join(csv_lines)
    )

    import_csv(cramped, tmp_path / "exports", tmp_path / "warehouse")
    snapshot = Warehouse(cramped, tmp_path / "warehouse").snapshot()
    for log in LOGS:
        assert_same_rows(snapshot.read(log), source_tables[log])
    quarantined = sorted(map(tuple, snapshot.read(IMPORT_QUARANTINE).collect()))
    assert quarantined == [
        (1, QUALITY_LOG.name, line, ["unparsed"]) for line in sorted(malformed)
    ]


def build_plant_with_invalid_counts():
    plant = build_master_data()
    shift = plant.shift("2026-03-01", 1, "M1")
    for row_id, good_pieces in [(1, 5), (2, 5), (2, 6), (3, -5)]:
        plant.add(QUALITY_LOG, row_id, shift["shift_log_id"], "P1", good_pieces, 0)
    plant.add(QUALITY_LOG, 4, 99, "P1", 5, 0)
    plant.add(QUALITY_LOG, 5, 99, "P" * 51, -5, 0)
    plant.add(QUALITY_LOG)
    return plant


def test_import_accepts_only_rows_that_satisfy_all_constraints(spark, tmp_path):
    source = build_plant_with_invalid_counts().save(tmp_path)
    target = tmp_path / "warehouse"
    assert lines(import_logs(spark, source, target)) == [
        "quality_log 1 imported 1",
        "quality_log 2 unique 2",
        "quality_log 3 row_rule 1",
        "quality_log 4 foreign_key 1",
        "quality_log 5 bounds 1",
        "quality_log None not_null 1",
        "shift_log 1 imported 1",
    ]
    assert Warehouse(spark, target).snapshot().read(IMPORT_QUARANTINE).count() == 6
    assert import_logs(spark, source, target).filter("status = 'imported'").isEmpty()
    assert lines(open_tables(spark, target)[QUALITY_LOG], "quality_log_id") == ["1"]


def test_invalid_logs_fail_strict_csv_import_and_staging_load(spark, tmp_path):
    source = build_plant_with_invalid_counts().save(tmp_path)
    target = tmp_path / "warehouse"
    for log in LOGS:
        write_csv(open_tables(spark, source)[log], str(tmp_path / "exports" / log.name))
    with pytest.raises(ConstraintError, match="repeated:quality_log_id"):
        import_csv(spark, tmp_path / "exports", target, strict=True)
    with pytest.raises(ConstraintError, match="unknown_key:shift_log_id"):
        staging_load(spark, source, target)
    assert Warehouse(spark, target).latest_version() == 0


def test_repaired_logs_pass_strict_refresh(spark, tmp_path):
    plant = build_worked_example()
    target = tmp_path / "warehouse"
    duplicate_shift = plant.copy_shift(2)
    duplicate_shift["machine_code"] = " m1"
    plant.count(duplicate_shift, "p2", 1, 1, "fin")
    plant.add(SHIFT_VOIDS, 4)
    assert lines(staging_repair(spark, plant.save(tmp_path), target)) == [
        "downtime_events 4 voided None None None None",
        "production_log 12 duplicate 2 None None None",
        "quality_log 10 corrected None 2 P2 FIN",
        "quality_log 4 voided None None None None",
        "quality_log 7 duplicate 6 None None None",
        "quality_log 9 duplicate 2 None None None",
        "shift_log 10 duplicate 2 None None None",
        "shift_log 4 voided None None None None",
    ]
    outputs = open_tables(spark, target)
    repaired = open_tables(spark, plant.save(tmp_path)).with_views(
        {t: outputs[t] for t in LOGS}
    )
    assert not full_etl(spark, repaired, strict=True).isEmpty()
    assert staging_repair(spark, repaired).isEmpty()


def test_imports_external_csv_with_crlf_and_multiline_fields(spark, tmp_path):
    plant = build_master_data()
    plant.shift("2026-03-01", 1, "M1")["shift_log_id"] = 2
    import_logs(spark, plant.save(tmp_path), tmp_path / "warehouse")
    csv_dir = tmp_path / "exports" / DOWNTIME_EVENTS.name
    csv_dir.mkdir(parents=True)
    record = '1,2,2026-03-01 06:00:00,2026-03-01 08:00:00.5+01:00,TRUE,JAM,"one\ntwo\r\nthree",'
    header = ",".join(DOWNTIME_EVENTS.columns)
    (csv_dir / "stops.csv").write_bytes(f"{header}\r\n{record}\r\n".encode())
    import_csv(
        spark, csv_dir.parent, tmp_path / "warehouse", [DOWNTIME_EVENTS], crlf=True
    )
    [event] = (
        open_tables(spark, tmp_path / "warehouse")[DOWNTIME_EVENTS]
        .toArrow()
        .to_pylist()
    )
    times = [utc("2026-03-01 06:00"), utc("2026-03-01 07:00:00.5")]
    assert list(event.values()) == [
        1,
        2,
        *times,
        True,
        "JAM",
        "one\ntwo\r\nthree",
        None,
    ]


def test_wide_exports_preserve_all_fact_rows(spark, awkward, tmp_path):
    star_export(spark, awkward, tmp_path)
    star = open_star(spark, awkward)
    snapshot = Warehouse(spark, tmp_path).snapshot()
    for fact, wide in WIDE_TABLES.items():
        matched_df = snapshot.read(wide).dropna(
            subset=[dim.columns[1] for dim in fact.parents]
        )
        assert matched_df.count() == star[fact].count() > 0
