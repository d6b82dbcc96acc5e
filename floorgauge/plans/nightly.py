"""End-to-end nightly job, from the inboxes to the KPIs."""

from pyspark.sql import DataFrame, SparkSession

from floorgauge.plans.calendar import Period
from floorgauge.plans.etl import refresh_facts
from floorgauge.plans.seeding import seed_master_data
from floorgauge.plans.staging import InboxLoad, stage_logs
from floorgauge.reports.effectiveness import monthly_machine_kpis
from floorgauge.sources.model import (
    DIM_MACHINE,
    DIM_PRODUCT,
    FACT_OEE,
    FACTS,
    LOG_INBOX,
    MASTER_DATA,
)
from floorgauge.sources.tables import Source, open_tables, open_snapshot_tables
from floorgauge.sources.warehouse import Warehouse


def inbox_to_kpis(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    event_facts: bool = False,
    period: Period | None = None,
) -> DataFrame:
    """Seed dimensions, load logs, refresh facts and return monthly KPIs for each machine.

    Dimensions load first so that older log rows are included as soon as their codes resolve. Every
    step is idempotent, so a failed job can be rerun. With ``event_facts``, the reason dimensions
    and both event facts are updated too. ``period`` sets the calendar's date range.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.update() as txn:
        seed_master_data(
            txn, tables, MASTER_DATA if event_facts else [DIM_MACHINE, DIM_PRODUCT]
        )
    stage_logs(tables, warehouse)
    InboxLoad(warehouse, tables[LOG_INBOX]).commit_all()
    staged_tables = open_snapshot_tables(warehouse.snapshot())
    refresh_facts(
        staged_tables, warehouse, FACTS if event_facts else [FACT_OEE], period=period
    )
    return monthly_machine_kpis(spark, warehouse.root)
