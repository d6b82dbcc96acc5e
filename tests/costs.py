"""Collect Spark shuffle and output metrics from the test session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from pathlib import Path
from time import monotonic, sleep
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import SparkSession

from floorgauge.sources.model import SHIFT_VOIDS
from tests.plants import PlantBuilder, build_master_data

SHIFTS, EVENTS = 300, 6000


@dataclass
class JobMetrics:
    """Total records shuffled and written, and shuffle records read per task."""

    shuffled: int = 0
    written: int = 0
    read_by_task: list[int] = field(default_factory=list)


def build_large_plant() -> PlantBuilder:
    """Build ``SHIFTS`` shifts (one voided) on 30 lines with ``EVENTS`` stops and as many counts."""
    plant = build_master_data()
    for i in range(60):
        plant.machine(f"N{i}", line=f"L{i // 2}")
    for i in range(SHIFTS):
        shift = plant.shift(date(2026, 3, 1) + timedelta(i // 60), 1, f"N{i % 60}")
        plant.run(shift, "P1", 1000)
        for event in range(EVENTS // SHIFTS):
            plant.stop(shift, event * 600, 60, "JAM")
            plant.count(shift, "P1", 49, 1, "FIN")
    plant.add(SHIFT_VOIDS, 1)
    return plant


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run inside the block, populated when the block exits."""
    [log_path] = Path(urlparse(spark.conf.get("spark.eventLog.dir")).path).glob(
        "local-*"
    )
    metrics = JobMetrics()
    start = _get_flushed_log_size(spark, log_path)
    yield metrics
    end = _get_flushed_log_size(spark, log_path)
    with log_path.open("rb") as log:
        log.seek(start)
        events = log.read(end - start).splitlines()
    for line in events:
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
            if task := json.loads(line).get("Task Metrics"):
                metrics.shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.written += task["Output Metrics"]["Records Written"]
                metrics.read_by_task.append(
                    task["Shuffle Read Metrics"]["Total Records Read"]
                )


def _get_flushed_log_size(spark: SparkSession, log_path: Path) -> int:
    """Return the event log size once pending events have been flushed.

    Events are written asynchronously but in order, so run a marker job and wait for it to appear.
    """
    marker = uuid4().hex
    start = log_path.stat().st_size
    deadline = monotonic() + 60
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    with log_path.open("rb") as log:
        while monotonic() < deadline:
            log.seek(start)
            if marker.encode() in log.read():
                return log.tell()
            sleep(0.05)
    raise TimeoutError(f"{log_path} was not written")
