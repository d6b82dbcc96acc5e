"""Streaming analysis of unplanned stops: downtime reason rankings per plant and repeat failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import HOUR, centiminutes, elapsed_micros
from floorgauge.operators.combine import union_by_name
from floorgauge.operators.intervals import group_overlaps
from floorgauge.operators.ordered import slices_needed
from floorgauge.operators.ranking import pareto
from floorgauge.operators.selection import KeySelection
from floorgauge.plans.lookups import with_dimension_key
from floorgauge.reports.causes import stop_count_and_minutes_exprs, total_minutes_expr
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DOWNTIME_EVENTS,
    SHIFT_LOG,
)
from floorgauge.sources.revisions import UpsertTable
from floorgauge.sources.schema import Table, unconstrained_fields
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables
from floorgauge.sources.warehouse import Transaction, Snapshot
from floorgauge.streaming.runner import StreamJob

PLANT_RANKING = Table(
    "plant_downtime_ranking",
    unconstrained_fields(
        plant_name="string",
        reason_code="string",
        stops="bigint",
        minutes="decimal(20,2)",
        share="double",
        pareto_rank="int",
    ),
)

_SERIES_KEY = ["machine_code", "downtime_reason_code"]
_SERIES_FIELDS = unconstrained_fields(
    machine_code="string",
    downtime_reason_code="string",
    first_start="timestamp",
    last_start="timestamp",
    stops="bigint",
)
# Store series of every length, since a late-arriving stop can extend a short one or merge two.
STOP_SERIES = UpsertTable(
    Table("stop_series", _SERIES_FIELDS), "last_start", *_SERIES_KEY
)

_STOP_FIELDS = unconstrained_fields(
    shift_log_id="bigint",
    downtime_reason_code="string",
    start_time="timestamp",
    end_time="timestamp",
)
# Per-job buffers for stops whose shift is not in the shift log yet.
PENDING_RANKING_STOPS = Table("unranked_stops", _STOP_FIELDS)
PENDING_SERIES_STOPS = Table("unchained_stops", _STOP_FIELDS)

# Maximum gap between the start times of consecutive stops in a series.
SERIES_GAP = 8 * HOUR


def _get_unplanned_stops(tables: Tables) -> DataFrame:
    stops_df = tables[DOWNTIME_EVENTS].filter(
        "NOT is_planned AND end_time > start_time"
    )
    return stops_df.select(*(column.name for column in _STOP_FIELDS))


def _resolve_stop_machines(
    draft: Transaction, pending_table: Table, batch: DataFrame, static: Tables
) -> DataFrame:
    """Return new and pending stops with their shift's machine, buffering any with no shift yet."""
    stops_df = union_by_name([draft.read(pending_table), batch])
    shifts_df = KeySelection(stops_df, "shift_log_id").pick(static[SHIFT_LOG])
    joined_df = materialize(
        stops_df.join(
            shifts_df.select("shift_log_id", "machine_code"), "shift_log_id", "left"
        )
    )
    draft.replace(pending_table, joined_df.filter("machine_code IS NULL"))
    return joined_df.dropna(subset="machine_code")


def _update_ranking(draft: Transaction, stops: DataFrame, static: Tables) -> None:
    """Add the batch to the stored totals and recompute the ranking.

    Dimensions are joined only to the batch aggregates, not to the shift log.
    """
    stops = _resolve_stop_machines(draft, PENDING_RANKING_STOPS, stops, static)
    durations_df = stops.withColumn("stop_us", elapsed_micros("start_time", "end_time"))
    batch_sums_df = (
        durations_df.withColumn("centiminutes", centiminutes("stop_us"))
        .groupBy("machine_code", F.col("downtime_reason_code").alias("reason_code"))
        .agg(*stop_count_and_minutes_exprs())
    )
    batch_sums_df = with_dimension_key(batch_sums_df, static, DIM_DOWNTIME_REASON)
    batch_sums_df = with_dimension_key(batch_sums_df, static, DIM_MACHINE, "plant_name")
    totals_df = (
        union_by_name([draft.read(PLANT_RANKING), batch_sums_df])
        .groupBy("plant_name", "reason_code")
        .agg(F.sum("stops").alias("stops"), total_minutes_expr())
    )
    draft.replace(
        PLANT_RANKING, pareto(totals_df, ["plant_name"], "minutes", "reason_code")
    )


def _extend_series(draft: Transaction, stops: DataFrame, static: Tables) -> None:
    """Sessionize stops: make each new stop a series, then merge series within ``SERIES_GAP``."""
    new_df = _resolve_stop_machines(
        draft, PENDING_SERIES_STOPS, stops, static
    ).selectExpr(
        *_SERIES_KEY,
        "start_time AS first_start",
        "start_time AS last_start",
        "1L AS stops",
    )
    affected_df = _find_series_within_gap(draft, new_df)
    combined_df = union_by_name([affected_df, new_df])
    intervals_df = (
        combined_df.groupBy(*_SERIES_KEY, F.unix_micros("first_start").alias("start"))
        .agg(F.max("last_start").alias("last_start"), F.sum("stops").alias("stops"))
        .withColumn("end", F.unix_micros("last_start") + SERIES_GAP)
    )
    series_df = (
        group_overlaps(
            intervals_df, _SERIES_KEY, "end", slices_needed(combined_df, _SERIES_KEY)
        )
        .groupBy(*_SERIES_KEY, F.timestamp_micros("chain_start").alias("first_start"))
        .agg(F.max("last_start").alias("last_start"), F.sum("stops").alias("stops"))
    )
    STOP_SERIES.revise(draft, series_df, outdated=affected_df)


def _find_series_within_gap(stored: Snapshot, new_df: DataFrame) -> DataFrame:
    """Find stored series within ``SERIES_GAP`` of the new stops' range per machine and reason."""
    since = F.expr(
        f"timestamp_micros(unix_micros(min(first_start)) - {SERIES_GAP}) AS since"
    )
    until = F.expr(
        f"timestamp_micros(unix_micros(max(last_start)) + {SERIES_GAP}) AS until"
    )
    ranges_df = materialize(new_df.groupBy(*_SERIES_KEY).agg(since, until))
    bounds = ranges_df.agg(
        F.unix_micros(F.min("since")), F.unix_micros(F.max("until"))
    ).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    series_df = STOP_SERIES.read(stored)
    series_df = series_df.filter(
        (series_df.last_start >= earliest) & (series_df.first_start <= latest)
    )
    join_conditions = [series_df[name] == ranges_df[name] for name in _SERIES_KEY]
    join_conditions.append(F.expr("last_start >= since AND first_start <= until"))
    return materialize(series_df.join(ranges_df, join_conditions, "left_semi"))


DOWNTIME_RANKING = StreamJob(
    "downtime_ranking", (DOWNTIME_EVENTS,), _get_unplanned_stops, _update_ranking
)
REPEAT_FAILURES = StreamJob(
    "repeat_failures", (DOWNTIME_EVENTS,), _get_unplanned_stops, _extend_series
)


def repeat_failures(stored: Snapshot, min_stops: int = 3) -> DataFrame:
    """Return the series with at least ``min_stops`` stops for the same machine and reason."""
    return STOP_SERIES.read(stored).filter(F.col("stops") >= min_stops)


def stream_downtime_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Replay stops as a stream and return each plant's final ranking of unplanned stop reasons."""
    return DOWNTIME_RANKING.replay(spark, source).read(PLANT_RANKING)


def stream_repeat_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Replay stops as a stream and return the final ``repeat_failures``."""
    return repeat_failures(REPEAT_FAILURES.replay(spark, source))
