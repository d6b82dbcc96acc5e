"""Streaming quality monitoring: hourly scrap rate alerts and uninspected production runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import DAY, HOUR
from floorgauge.operators.combine import run_concurrently, union_by_name
from floorgauge.operators.selection import KeySelection
from floorgauge.plans.summaries import SHIFT_PRODUCT_KEY
from floorgauge.sources.model import PRODUCTION_LOG, QUALITY_LOG
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables
from floorgauge.sources.warehouse import Transaction
from floorgauge.streaming.runner import StreamJob

# Alert when the hourly scrap rate exceeds ALERT_RATE with at least ALERT_MIN_PIECES inspected.
ALERT_RATE = 0.05
ALERT_MIN_PIECES = 200

# A quality count covers a run if their created_at timestamps are at most this far apart.
INSPECTION_WINDOW = DAY

_HOUR_KEY = ["hour_start", "product_code"]
_HOURLY_FIELDS = unconstrained_fields(
    product_code="string",
    hour_start="timestamp",
    inspected_pieces="bigint",
    scrap_pieces="bigint",
)
# Each batch's partial sums per hour. A late-arriving count can trigger an alert for any hour.
HOURLY_SUMS = UpsertTable(Table("hourly_scrap_sums", _HOURLY_FIELDS), *_HOUR_KEY)
SCRAP_ALERTS = UpsertTable(
    Table(
        "scrap_alerts", (*_HOURLY_FIELDS, *unconstrained_fields(scrap_rate="double"))
    ),
    *_HOUR_KEY,
)

_RUN_FIELDS = unconstrained_fields(shift_log_id="bigint", product_code="string")
# First and last count time per shift, product and slot (a tumbling window of INSPECTION_WINDOW).
INSPECTION_TIMES = UpsertTable(
    Table(
        "inspection_times",
        (
            *_RUN_FIELDS,
            *unconstrained_fields(slot="bigint", first="bigint", last="bigint"),
        ),
    ),
    "shift_log_id",
)
UNINSPECTED_RUNS = UpsertTable(
    Table(
        "uninspected_runs",
        (PRODUCTION_LOG.fields[0], *_RUN_FIELDS, PRODUCTION_LOG.fields[-1]),
    ),
    "shift_log_id",
)

_SLOT_KEY = [*SHIFT_PRODUCT_KEY, "slot"]
_SLOT_EXPR = (
    f"unix_micros(created_at) - pmod(unix_micros(created_at), {INSPECTION_WINDOW})"
)


def _get_counts_with_hour(tables: Tables) -> DataFrame:
    hour_expr = f"unix_micros(created_at) - pmod(unix_micros(created_at), {HOUR})"
    counts_df = tables[QUALITY_LOG].dropna(subset="created_at")
    return counts_df.selectExpr(
        "product_code",
        f"timestamp_micros({hour_expr}) AS hour_start",
        "CAST(good_pieces AS BIGINT) + scrap_pieces AS inspected_pieces",
        "scrap_pieces",
    )


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("inspected_pieces", "scrap_pieces")
    )
    return counts.groupBy(*_HOUR_KEY).agg(*sum_exprs)


def _update_alerts(draft: Transaction, counts: DataFrame, _static: Tables) -> None:
    """Recompute alerts for the affected hours. A late-arriving count can raise or clear one."""
    batch_sums_df = materialize(_aggregate_by_hour(counts))
    hour_keys = KeySelection(batch_sums_df, *_HOUR_KEY)
    alerts_df = (
        _aggregate_by_hour(
            union_by_name([HOURLY_SUMS.read(draft, hour_keys), batch_sums_df])
        )
        .withColumn("scrap_rate", F.try_divide("scrap_pieces", "inspected_pieces"))
        .filter(f"inspected_pieces >= {ALERT_MIN_PIECES} AND scrap_rate > {ALERT_RATE}")
    )
    jobs = [
        partial(HOURLY_SUMS.revise, draft, batch_sums_df),
        partial(
            SCRAP_ALERTS.revise,
            draft,
            alerts_df,
            outdated=SCRAP_ALERTS.read(draft, hour_keys),
        ),
    ]
    run_concurrently(draft.spark, jobs)


def _union_runs_and_counts(tables: Tables) -> DataFrame:
    entries_df = union_by_name([tables[PRODUCTION_LOG], tables[QUALITY_LOG]])
    return UNINSPECTED_RUNS.table.conform(entries_df).dropna(subset="created_at")


def _merge_slots(df: DataFrame) -> DataFrame:
    return df.groupBy(*_SLOT_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _update_uninspected_runs(
    draft: Transaction, batch: DataFrame, _static: Tables
) -> None:
    """Track each run as uninspected until a quality count that covers it arrives, however late."""
    counts_df = batch.filter("production_log_id IS NULL").selectExpr(
        *SHIFT_PRODUCT_KEY,
        f"{_SLOT_EXPR} AS slot",
        "unix_micros(created_at) AS first",
        "unix_micros(created_at) AS last",
    )
    affected_keys = KeySelection(batch, "shift_log_id")
    inspection_times_df = union_by_name(
        [INSPECTION_TIMES.read(draft, affected_keys), counts_df]
    )

    # A slot is no longer than the inspection window, so its counts cover one contiguous interval
    # that extends only into the adjacent slots. Each run thus joins to at most three intervals.
    coverage_df = _merge_slots(inspection_times_df).selectExpr(
        *SHIFT_PRODUCT_KEY,
        f"stack(3, slot - {INSPECTION_WINDOW}, slot, slot + {INSPECTION_WINDOW}) AS slot",
        f"timestamp_micros(first - {INSPECTION_WINDOW}) AS covered_from",
        f"timestamp_micros(last + {INSPECTION_WINDOW}) AS covered_until",
    )
    existing_df = UNINSPECTED_RUNS.read(draft, affected_keys)
    runs_df = union_by_name([existing_df, batch.dropna(subset="production_log_id")])
    runs_df = runs_df.withColumn("slot", F.expr(_SLOT_EXPR))
    join_conditions = [runs_df[name] == coverage_df[name] for name in _SLOT_KEY]
    join_conditions.append(F.expr("created_at BETWEEN covered_from AND covered_until"))
    uninspected_df = runs_df.join(coverage_df, join_conditions, "left_anti")
    jobs = [
        partial(INSPECTION_TIMES.revise, draft, _merge_slots(counts_df)),
        partial(UNINSPECTED_RUNS.revise, draft, uninspected_df, outdated=existing_df),
    ]
    run_concurrently(draft.spark, jobs)


SCRAP_WATCH = StreamJob(
    "scrap_watch", (QUALITY_LOG,), _get_counts_with_hour, _update_alerts
)
INSPECTION_WATCH = StreamJob(
    "inspection_watch",
    (PRODUCTION_LOG, QUALITY_LOG),
    _union_runs_and_counts,
    _update_uninspected_runs,
)


def stream_scrap_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the quality log as a stream and return the scrap alerts per product and hour."""
    return SCRAP_ALERTS.read(SCRAP_WATCH.replay(spark, source))


def stream_uninspected_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Replay runs and quality counts as streams and return the runs with no count within a day."""
    return UNINSPECTED_RUNS.read(INSPECTION_WATCH.replay(spark, source))
