"""Tests that imports avoid shuffling log rows and that CSV exports are compressed."""

import gzip

import pytest

from floorgauge.operators import selection
from floorgauge.plans.imports import import_logs
from floorgauge.sources.csv_files import write_csv
from floorgauge.sources.model import QUALITY_LOG
from floorgauge.sources.tables import open_tables
from tests.compare import lines
from tests.costs import EVENTS, SHIFTS, measured
from tests.plants import build_master_data


def test_import_and_reimport_do_not_shuffle_logs(shuffling, busy, tmp_path):
    for status in ("imported", "unique"):
        with measured(shuffling) as metrics:
            result_df = import_logs(shuffling, busy, tmp_path)
        assert lines(result_df.groupBy("status").count()) == [
            f"{status} {2 * (SHIFTS + EVENTS)}"
        ]
        assert 0 < metrics.shuffled < EVENTS / 4


@pytest.mark.parametrize("limit", [0, 1000])
def test_import_statuses_match_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", limit)
    plant = build_master_data()
    target = tmp_path / "warehouse"
    plant.shift("2026-03-01", 1, "M1")
    for ids in ([-1, 63], [63, 64, 64, -64, None, None]):
        for row_id in ids:
            plant.add(QUALITY_LOG, row_id, 1, "P1", 5, 0)
        plant.add(QUALITY_LOG, len(ids), 99, "P1", 5, 0)
        result_df = import_logs(spark, plant.save(tmp_path), target)
    assert lines(result_df.filter("log_name = 'quality_log'").drop("log_name")) == [
        "-1 unique 1",
        "-64 imported 1",
        "2 foreign_key 1",
        "6 foreign_key 1",
        "63 unique 2",
        "64 unique 2",
        "None not_null 2",
    ]


def test_csv_compression_preserves_content_and_reduces_size(spark, busy, tmp_path):
    quality_df = open_tables(spark, busy)[QUALITY_LOG]
    write_csv(quality_df, str(tmp_path / "packed"))
    write_csv(quality_df, str(tmp_path / "plain"), compress=False)
    [gzip_file], [plain_file] = tmp_path.glob("packed/*.csv.gz"), tmp_path.glob(
        "plain/*.csv"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 3
