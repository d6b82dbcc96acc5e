"""Tests for the command-line interface."""

import pytest

from floorgauge.cli import main
from floorgauge.sources.model import QUALITY_LOG
from floorgauge.sources.warehouse import Warehouse
from floorgauge.streaming.quality import SCRAP_ALERTS
from tests.plants import utc, build_worked_example, write_rows


def test_refresh_then_report(spark, example, tmp_path, capsys):
    main(["refresh", example, str(tmp_path / "warehouse"), "--strict"])
    assert "fact_oee_summary" in capsys.readouterr().out
    main(
        [
            "report",
            "kpi_cards",
            str(tmp_path / "warehouse"),
            "--output",
            str(tmp_path / "cards"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "cards")).first().fact_rows == 8


def test_stream_processes_available_data_and_exits(spark, example, tmp_path):
    quality_rows = [
        row | {"created_at": utc("2026-03-02")}
        for row in build_worked_example().rows[QUALITY_LOG]
    ]
    write_rows(
        tmp_path / "landing" / "quality_log" / "counts.parquet",
        QUALITY_LOG,
        quality_rows,
    )
    warehouse_dir = str(tmp_path / "warehouse")
    main(
        [
            "stream",
            "scrap_watch",
            example,
            warehouse_dir,
            "--landing",
            str(tmp_path / "landing"),
        ]
    )
    alerts = SCRAP_ALERTS.read(Warehouse(spark, warehouse_dir).snapshot()).collect()
    assert [alert.product_code for alert in alerts] == ["P1"]
