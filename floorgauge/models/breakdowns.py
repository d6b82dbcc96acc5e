"""Predict the risk of a machine breakdown in the upcoming shift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import HOUR
from floorgauge.models import DEFAULT_CUTOFF
from floorgauge.operators.regression import ridge
from floorgauge.plans.lookups import with_dimension_key
from floorgauge.plans.summaries import classify_stops
from floorgauge.sources.model import DIM_MACHINE, SHIFT_LOG, SHIFT_START_HOURS
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables, open_tables

# Pseudo-count of shifts at the fleet failure rate, used to smooth each machine's rate.
_FLEET_PRIOR_SHIFTS = 4
# Lookback periods in hours, each mapped to a pseudo-count of shifts that smooths a short history.
_PERIODS = {24: 3, 7 * 24: 10, 28 * 24: 20}
_RIDGE_PENALTY = 5.0


def breakdown_risk_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the breakdown probability and actual outcome of each shift on or after ``cutoff``.

    The risk is the machine's long-run failure rate, adjusted for the shift type and for deviations
    from that rate over the last day, week and four weeks. The adjustments are fitted on shifts
    before ``cutoff``. A shift's features use only shifts that had ended by the time it started.
    """
    shifts = materialize(_labelled_shifts(open_tables(spark, source)))
    is_training = F.col("shift_date") < cutoff
    fleet_rate = (
        shifts.filter(is_training).selectExpr("coalesce(avg(failed), 0.5D)").first()[0]
    )

    features = {
        f"excess_{hours}": F.expr(
            f"(failed_{hours} - worked_{hours} * usual) / (worked_{hours} + {prior_shifts})"
        )
        for hours, prior_shifts in _PERIODS.items()
    }
    features |= {
        f"in_{name.lower()}": F.expr(
            f"IF(shift_type = '{name}', usual * (1 - usual), 0)"
        )
        for name in SHIFT_START_HOURS
    }
    baseline_rate = (F.col("failed_ever") + _FLEET_PRIOR_SHIFTS * fleet_rate) / (
        F.col("worked_ever") + _FLEET_PRIOR_SHIFTS
    )
    shift_features = (
        shifts.join(materialize(_failure_history(shifts)), ["machine_code", "hour"])
        .withColumn("usual", baseline_rate)
        .withColumns(features)
    )
    weights = ridge(
        shift_features.filter(is_training),
        list(features),
        "(failed - usual)",
        _RIDGE_PENALTY,
    )
    adjustment_sql = " + ".join(
        f"{weight!r}D * {name}" for name, weight in zip(features, weights)
    )
    return shift_features.filter(~is_training).selectExpr(
        "shift_log_id",
        "machine_code",
        "failed = 1 AS had_breakdown",
        f"least(greatest(usual + {adjustment_sql}, 0), 1) AS risk",
    )


def _labelled_shifts(tables: Tables) -> DataFrame:
    """Label shifts by failure. Round starts down and ends up to the hour to avoid label leakage."""
    failures = (
        classify_stops(tables)
        .filter("is_failure")
        .selectExpr("shift_log_id", "1 failed")
    )
    return (
        with_dimension_key(tables[SHIFT_LOG], tables, DIM_MACHINE)
        .join(failures.distinct(), "shift_log_id", "left")
        .selectExpr(
            "shift_log_id",
            "machine_code",
            "shift_date",
            "shift_type",
            f"floor(unix_micros(shift_start_time) / {HOUR}) AS hour",
            f"ceil(unix_micros(shift_end_time) / {HOUR}) AS end_hour",
            "coalesce(failed, 0) AS failed",
        )
    )


def _failure_history(shifts: DataFrame) -> DataFrame:
    """Count each machine's completed and failed shifts as of each shift start hour.

    The windows run over hourly aggregates, so the date range bounds any machine's partition size.
    """
    hourly = (
        shifts.selectExpr(
            "machine_code",
            "stack(2, hour, 1, 0, 0, end_hour, 0, 1, failed) AS (hour, started, worked, failed)",
        )
        .groupBy("machine_code", "hour")
        .agg(*(F.sum(name).alias(name) for name in ("started", "worked", "failed")))
    )

    def cumulative_sum(column: str, hours_ago: int) -> Column:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {hours_ago} PRECEDING"
        window = f"OVER (PARTITION BY machine_code ORDER BY hour {frame})"
        return F.expr(f"coalesce(sum({column}) {window}, 0)")

    counts = {}
    for column in ("worked", "failed"):
        counts[f"{column}_ever"] = cumulative_sum(column, 0)
        counts |= {
            f"{column}_{hours}": cumulative_sum(column, 0)
            - cumulative_sum(column, hours)
            for hours in _PERIODS
        }
    return (
        hourly.withColumns(counts)
        .filter("started > 0")
        .select("machine_code", "hour", *counts)
    )
