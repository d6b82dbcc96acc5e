"""Test that streaming results match batch results regardless of batch boundaries or crashes."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from floorgauge.definitions import load_definition
from floorgauge.sources.model import LOG_INBOX, QUALITY_LOG, SHIFT_LOG
from floorgauge.sources.tables import open_tables
from floorgauge.sources.warehouse import Warehouse
from floorgauge.streaming import inbox, oee, quality, stops
from floorgauge.streaming.runner import StreamJob
from tests.compare import assert_same_rows, lines, count_rows_written, run_sql
from tests.plants import build_edge_case_plant, build_master_data, utc, write_rows

JOBS = {
    "stream_inbox_validation": (inbox.INBOX_VALIDATION, inbox.entry_destinations),
    "stream_oee_upsert": (oee.OEE_UPSERT, oee.CURRENT_OEE.read),
    "stream_downtime_pareto": (
        stops.DOWNTIME_RANKING,
        lambda s: s.read(stops.PLANT_RANKING),
    ),
    "stream_repeat_failures": (stops.REPEAT_FAILURES, stops.repeat_failures),
    "stream_scrap_alerts": (quality.SCRAP_WATCH, quality.SCRAP_ALERTS.read),
    "stream_uninspected_runs": (
        quality.INSPECTION_WATCH,
        quality.UNINSPECTED_RUNS.read,
    ),
}


class CrashAfterCommitJob(StreamJob):
    def commit(self, *args):
        super().commit(*args)
        raise RuntimeError("died before Spark noted the batch")


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_out_of_order_rows_and_crashes(
    spark, awkward, tmp_path, name
):
    job, read_result = JOBS[name]
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    landing = tmp_path / "landing"
    rows = build_edge_case_plant().rows
    for table in job.inputs:
        random.Random(table.name).shuffle(rows[table])

    def write_input_batch(index):
        for table in job.inputs:
            write_rows(
                landing / table.name / f"{index}.parquet", table, rows[table][index::4]
            )

    def apply_then_crash(*args):
        job.apply(*args)
        raise RuntimeError("died before publishing")

    failing_jobs = [
        CrashAfterCommitJob(**vars(job)),
        replace(job, apply=apply_then_crash),
    ]
    for index, failing_job in enumerate(failing_jobs):
        write_input_batch(index)
        with pytest.raises(StreamingQueryException, match="died before"):
            failing_job.start(warehouse, awkward, str(landing)).awaitTermination()
    write_input_batch(2)
    write_input_batch(3)
    job.start(warehouse, awkward, str(landing), max_files=1).awaitTermination()

    assert warehouse.latest_version() == 4
    assert_same_rows(
        read_result(warehouse.snapshot()), run_sql(awkward, load_definition(name))
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, example, tmp_path):
    job = quality.SCRAP_WATCH
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.update() as txn:
        txn.marks[job.name] = 5
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.commit(warehouse, example, quality.SCRAP_ALERTS.table.empty(spark), 0)


def test_scrap_alerts_use_no_stateful_operators(spark, example, tmp_path):
    write_rows(tmp_path / "landing/quality_log/0.parquet", QUALITY_LOG, [])
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    query = quality.SCRAP_WATCH.start(warehouse, example, str(tmp_path / "landing"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


class MicroBatchDriver:
    """Run a job one micro-batch at a time on input rows added to ``plant`` since the last batch."""

    def __init__(self, spark, folder, name):
        self._job, self._result = JOBS[name]
        self._spark = spark
        self._folder = folder
        self.plant = build_master_data()
        self._warehouse = Warehouse(spark, folder / "warehouse")

    def batch(self, *columns):
        """Commit a batch, store its output row count in ``written`` and return the job's result."""
        source = self.plant.save(self._folder)
        rows_before = count_rows_written(self._warehouse.root)
        batch_df = self._job.transform(open_tables(self._spark, source))
        self._job.commit(
            self._warehouse, source, batch_df, self._warehouse.latest_version()
        )
        self.written = count_rows_written(self._warehouse.root) - rows_before
        for table in self._job.inputs:
            self.plant.rows[table].clear()
        return lines(self._result(self._warehouse.snapshot()), *columns)


def test_inbox_routing_is_idempotent_on_redelivery(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, "stream_inbox_validation")
    for _ in range(2):
        driver.plant.add(LOG_INBOX, 1, "quality_log", 99, product_code="P1")
        driver.plant.add(
            LOG_INBOX, 2, "quality_log", None, product_code="P" * 51, good_pieces=-1
        )
        assert driver.batch() == [
            "1 quality_log 0 accepted",
            "2 quality_log 3 quarantine",
        ]
    assert driver.written == 0


def test_oee_waits_for_parent_shift_and_updates_on_late_inspection(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, "stream_oee_upsert")
    shift = driver.plant.shift("2026-03-01", 1, "M1")
    driver.plant.stop(shift, 0, 14400, "JAM")
    driver.plant.run(shift, "P1", 400)
    driver.plant.rows[SHIFT_LOG].clear()
    ratio_columns = "availability_pct", "performance_pct", "quality_pct", "oee_pct"
    assert driver.batch() == []
    driver.plant.add(SHIFT_LOG, **shift)
    assert driver.batch(*ratio_columns) == ["0.5 0.5 0 0"]
    driver.plant.count(shift, "P1", 300, 100)
    assert driver.batch(*ratio_columns) == ["0.5 0.5 0.75 0.1875"]


def test_stop_is_ranked_only_after_its_shift_arrives(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, "stream_downtime_pareto")
    shift, late_shift = (
        driver.plant.shift("2026-03-01", number, "M1") for number in (1, 2)
    )
    driver.plant.rows[SHIFT_LOG].remove(late_shift)
    driver.plant.stop(shift, 0, 600, "JAM")
    driver.plant.stop(shift, 0, 900, "JAM", planned=True)
    driver.plant.stop(late_shift, 0, 600, "FUSE")
    assert driver.batch() == ["A JAM 1 10 1 1"]
    driver.plant.add(SHIFT_LOG, **late_shift)
    assert driver.batch() == driver.batch() == ["A FUSE 1 10 0.5 1", "A JAM 1 10 0.5 2"]


def test_stop_with_late_shift_merges_two_failure_series(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, "stream_repeat_failures")
    gap = 8 * 3600
    shift, late_shift = (
        driver.plant.shift("2026-03-01", number, "M1") for number in (1, 2)
    )
    driver.plant.rows[SHIFT_LOG].remove(late_shift)
    for offset in (0, 2 * gap, 3 * gap + 0.000001):
        driver.plant.stop(shift, offset, 60, "JAM")
    driver.plant.stop(late_shift, 0, 60, "JAM")
    assert driver.batch() == []
    driver.plant.add(SHIFT_LOG, **late_shift)
    assert driver.batch() == ["M1 JAM 03-01T06:00 03-01T22:00 3"]


def test_late_inspection_triggers_or_retracts_scrap_alert(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, "stream_scrap_alerts")
    shift = driver.plant.shift("2026-03-01", 1, "M1")
    driver.plant.count(
        shift, "P1", 189, 11, created_at=utc("2026-03-01 06:59:59.999999")
    )
    driver.plant.count(shift, "P1", 99, 100, created_at=utc("2026-03-01 07:00"))
    driver.plant.count(shift, "P1", 0, 500)
    assert driver.batch() == ["P1 03-01T06:00 200 11 0.055"]
    driver.plant.count(shift, "P1", 20, 0, created_at=utc("2026-03-01 06:00"))
    driver.plant.count(shift, "P1", 1, 0, created_at=utc("2026-03-01 07:30"))
    assert driver.batch() == ["P1 03-01T07:00 200 100 0.5"]


def test_inspection_matches_runs_within_one_day_inclusive(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, "stream_uninspected_runs")
    inspected_at = utc("2026-03-02 12:00")
    shift = driver.plant.shift("2026-03-01", 1, "M1")
    over_limit = timedelta(1, microseconds=1)
    for offset in (-over_limit, timedelta(-1), timedelta(1), over_limit):
        driver.plant.run(shift, "P1", 1, created_at=inspected_at + offset)
    driver.plant.run(shift, "p1", 1, created_at=inspected_at)
    driver.plant.run(shift, "P1", 1)
    assert driver.batch("production_log_id") == ["1", "2", "3", "4", "5"]
    driver.plant.count(shift, "P1", 0, 0, created_at=inspected_at)
    assert driver.batch("production_log_id") == ["1", "4", "5"]


@pytest.mark.parametrize("name", JOBS)
def test_late_data_writes_few_rows_regardless_of_history_size(spark, tmp_path, name):
    driver = MicroBatchDriver(spark, tmp_path, name)

    def add_log_rows(shift, row_id):
        audit_fields = {"created_at": shift["shift_end_time"]}
        for offset in (0, 600, 1200):
            driver.plant.stop(shift, offset, 60, "JAM", **audit_fields)
        driver.plant.run(shift, "P1", 10, **audit_fields)["production_log_id"] = row_id
        driver.plant.count(shift, "P2", 200, 100, **audit_fields)
        driver.plant.add(
            LOG_INBOX, row_id, "quality_log", row_id % 2 or None, product_code="P1"
        )

    days = (utc("2025-11-01").date() + timedelta(i) for i in range(300))
    shifts = [driver.plant.shift(day, 1, "M1") for day in days]
    for row_id, shift in enumerate(shifts):
        add_log_rows(shift, row_id)
    before = driver.batch()
    add_log_rows(shifts[0], 300)
    assert driver.batch() != before
    assert driver.written <= 5
