"""Incremental updates of OEE per shift and product from the four log streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.combine import run_concurrently, union_by_name
from floorgauge.operators.selection import KeySelection
from floorgauge.plans.facts import oee_from_totals
from floorgauge.plans.incremental import CURRENT_OEE, merge_shifts
from floorgauge.plans.summaries import (
    union_piece_entries,
    piece_sum_exprs,
    get_stop_durations,
)
from floorgauge.sources.model import LOGS, SHIFT_LOG
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables
from floorgauge.sources.warehouse import Transaction
from floorgauge.streaming.runner import StreamJob

_GROUPING_FIELDS = unconstrained_fields(
    shift_log_id="bigint",
    shift_date="date",
    shift_type="string",
    machine_code="string",
    shift_start_time="timestamp",
    shift_end_time="timestamp",
    is_planned="boolean",
    product_code="string",
)
_SHIFT_COLUMNS = [
    column.name for column in _GROUPING_FIELDS if column.name in SHIFT_LOG.columns
]
_MEASURE_FIELDS = unconstrained_fields(
    stop_us="bigint",
    runs="bigint",
    ideal_cycle_time_sec="decimal(8,2)",
    total_strokes="bigint",
    total_pieces="bigint",
    good_pieces="bigint",
    scrap_pieces="bigint",
)

# Each batch's shifts and partial aggregates: stop time per shift and is_planned flag, and pieces
# per shift and product. Aggregates for a late-arriving shift are buffered here until it arrives.
BATCH_SUMS = UpsertTable(
    Table("oee_batch_sums", (*_GROUPING_FIELDS, *_MEASURE_FIELDS)), SHIFT_LOG.key
)


def _union_log_rows(tables: Tables) -> DataFrame:
    df = union_by_name(
        [tables[SHIFT_LOG], get_stop_durations(tables), union_piece_entries(tables)]
    )
    return BATCH_SUMS.table.conform(df)


def _upsert_affected_shifts(
    draft: Transaction, batch: DataFrame, static: Tables
) -> None:
    grouped = batch.groupBy(*(column.name for column in _GROUPING_FIELDS))
    batch_sums_df = materialize(
        grouped.agg(F.sum("stop_us").alias("stop_us"), *piece_sum_exprs())
    )
    affected_keys = KeySelection(batch_sums_df, SHIFT_LOG.key)
    sums_df = union_by_name([BATCH_SUMS.read(draft, affected_keys), batch_sums_df])
    shifts_df = sums_df.dropna(subset="shift_date").select(_SHIFT_COLUMNS)
    stops_df = sums_df.dropna(subset="stop_us")
    pieces_df = sums_df.dropna(subset="product_code")
    oee_df = oee_from_totals(
        static.with_views({SHIFT_LOG: shifts_df}), stops_df, pieces_df
    )
    run_concurrently(
        draft.spark,
        [
            lambda: BATCH_SUMS.revise(draft, batch_sums_df),
            lambda: merge_shifts(draft, CURRENT_OEE, affected_keys, oee_df),
        ],
    )


OEE_UPSERT = StreamJob("oee_upsert", LOGS, _union_log_rows, _upsert_affected_shifts)


def stream_oee_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the four logs as streams and return the final OEE rows."""
    return CURRENT_OEE.read(OEE_UPSERT.replay(spark, source))
