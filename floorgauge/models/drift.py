"""Detect gradual upward drift in the scrap rate over successive shifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.ordered import (
    with_running_aggregates,
    running_sum,
    slices_needed,
)
from floorgauge.plans.lookups import with_dimension_key
from floorgauge.sources.model import DIM_MACHINE, QUALITY_LOG, SHIFT_LOG
from floorgauge.sources.scratch import materialize, materialize_from
from floorgauge.sources.tables import Source, Tables, open_tables

_CHUNK_KEYS = ["machine_code", "chunk"]
_ALARM_SCHEMA = "struct<shift_log_id: bigint, scrap_rate: double, score: double>"


def scrap_drift_cusum(
    spark: SparkSession,
    source: Source,
    allowance: float = 1.5,
    limit: float = 5.0,
    chunk_size: int = 10_000,
) -> DataFrame:
    """Return one-sided CUSUM alarms relative to each machine's baseline scrap rate.

    Each shift adds its scrap rate minus ``allowance`` times the baseline to a score floored at 0.
    A score above ``limit`` times the baseline raises an alarm and resets to 0.

    The score is sequential, but long histories are chunked to avoid running in one task. Chunks are
    scored in parallel from 0, then rescored if the previous chunk ends on a different score. Once a
    score returns to 0 it no longer depends on its initial value, so a second pass usually converges
    to the exact result.
    """
    tables = open_tables(spark, source)
    return materialize_from(
        spark,
        lambda: _detect_alarms(_chunk_shifts(tables, chunk_size), allowance, limit),
    )


def _detect_alarms(chunks: DataFrame, allowance: float, limit: float) -> DataFrame:
    chunks = materialize(chunks)
    baselines = chunks.groupBy("machine_code").agg(
        F.expr("sum(scrap) / sum(pieces) baseline_rate")
    )
    chunks = chunks.join(materialize(baselines), "machine_code")

    def score_chunks(df: DataFrame) -> DataFrame:
        outcome_expr = f"{_score_chunk_sql(allowance, limit)} AS outcome"
        return df.selectExpr(*_CHUNK_KEYS, "baseline_rate", "opening", outcome_expr)

    scored = materialize(score_chunks(chunks.withColumn("opening", F.lit(0.0))))
    while not (corrections := _corrected_opening_scores(scored)).isEmpty():
        unchanged = scored.join(corrections, _CHUNK_KEYS, "left_anti")
        scored = materialize(
            unchanged.unionByName(score_chunks(chunks.join(corrections, _CHUNK_KEYS)))
        )
    return scored.selectExpr(
        "machine_code", "baseline_rate", "inline(outcome.alarms)"
    ).select("shift_log_id", "machine_code", "scrap_rate", "baseline_rate", "score")


def _chunk_shifts(tables: Tables, chunk_size: int) -> DataFrame:
    """Group each machine's inspected shifts into time-ordered arrays of at most ``chunk_size``."""
    quality_totals = (
        tables[QUALITY_LOG]
        .groupBy("shift_log_id")
        .agg(
            F.expr("sum(scrap_pieces) AS scrap"),
            F.expr("sum(good_pieces) + sum(scrap_pieces) AS pieces"),
        )
        .filter("pieces > 0")
    )
    shifts = with_dimension_key(tables[SHIFT_LOG], tables, DIM_MACHINE).join(
        quality_totals, "shift_log_id"
    )
    order_cols = ["shift_start_time", "shift_log_id"]
    numbered = with_running_aggregates(
        shifts.select("machine_code", *order_cols, "scrap", "pieces"),
        ["machine_code"],
        order_cols,
        {"position": running_sum(F.lit(1))},
        slices=slices_needed(tables[SHIFT_LOG], ["machine_code"]),
    )
    shift_struct = F.struct(*order_cols, F.expr("scrap / pieces AS scrap_rate"))
    return numbered.groupBy(
        "machine_code", F.expr(f"(position - 1) DIV {chunk_size} AS chunk")
    ).agg(
        F.sort_array(F.collect_list(shift_struct)).alias("shifts"),
        *(F.sum(name).alias(name) for name in ("scrap", "pieces")),
    )


def _score_chunk_sql(allowance: float, limit: float) -> str:
    """Build the SQL for a chunk's ``alarms`` and closing ``score`` from its ``opening`` score."""
    score = f"greatest(0, state.score + (shift.scrap_rate - {allowance!r}D * baseline_rate))"
    alarm = f"struct(shift.shift_log_id, shift.scrap_rate, {score} AS score)"
    return f"""
        aggregate(
            shifts,
            struct(opening AS score, CAST(array() AS array<{_ALARM_SCHEMA}>) AS alarms),
            (state, shift) -> IF(
                {score} > {limit!r}D * baseline_rate,
                struct(0D AS score, array_append(state.alarms, {alarm}) AS alarms),
                struct({score} AS score, state.alarms AS alarms)))"""


def _corrected_opening_scores(scored: DataFrame) -> DataFrame:
    """Return a corrected ``opening`` where it differs from the previous chunk's closing score."""
    closing_scores = scored.selectExpr(
        "machine_code", "chunk + 1 AS chunk", "outcome.score AS closing"
    )
    mismatched = scored.join(closing_scores, _CHUNK_KEYS).filter("closing != opening")
    return mismatched.selectExpr(*_CHUNK_KEYS, "closing AS opening")
