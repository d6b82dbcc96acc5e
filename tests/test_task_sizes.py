"""Test that the rows read per report task stay bounded as the logs grow."""

from floorgauge.audits.logs import late_entry_report
from floorgauge.operators.sizing import ROWS_PER_TASK
from floorgauge.reports.downtime import line_concurrent_stops
from tests.costs import EVENTS, SHIFTS, measured


def test_line_concurrent_stops_scales_tasks_with_stop_count(shuffling, busy):
    shuffling.conf.set(ROWS_PER_TASK, "100")
    shuffling.conf.set("spark.sql.shuffle.partitions", "1")
    with measured(shuffling) as metrics:
        periods = line_concurrent_stops(shuffling, busy).collect()
    assert [row.peak_machines for row in periods] == [2] * (EVENTS // 2)
    assert max(metrics.read_by_task) < EVENTS / 2


def test_late_entry_report_bounds_task_size_without_sorting(shuffling, busy, capsys):
    shuffling.conf.set(ROWS_PER_TASK, "20")
    shuffling.conf.set("spark.sql.shuffle.partitions", "1")
    report = late_entry_report(shuffling, busy)
    with measured(shuffling) as metrics:
        assert sum(row.row_count for row in report.collect()) == 2 * (SHIFTS + EVENTS)
    assert max(metrics.read_by_task) < EVENTS / 2
    report.explain()
    assert "Sort" not in capsys.readouterr().out
