"""Detect shifts that deviate from the baseline for their machine and product."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.ratios import BASIS_POINT_SCALE
from floorgauge.functions.times import key_to_date
from floorgauge.operators.combine import run_concurrently
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.sources.model import DIM_MACHINE, DIM_PRODUCT, FACT_OEE
from floorgauge.sources.schema import Dimension
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source


class _Signal(NamedTuple):
    """A SQL expression for a measure, transformed to a roughly symmetric distribution.

    ``wider`` is the dimension used to smooth the baseline when a machine has rarely made a product.
    ``min_spread`` prevents negligible deviations from being flagged in a low-variance process.
    """

    value: str
    wider: Dimension
    min_spread: float


_SIGNALS = {
    "stops": _Signal("sqrt(stopped_share)", DIM_MACHINE, 0.1),
    "speed": _Signal("ln(0.01D + speed)", DIM_MACHINE, 0.1),
    "scrap": _Signal("sqrt(scrap_rate)", DIM_PRODUCT, 0.03),
}
_MACHINE_PRODUCT_KEYS = [DIM_MACHINE.key, DIM_PRODUCT.key]
_CONTEXT_COLUMNS = [
    "shift_log_id",
    "date_key",
    "shift_type",
    "oee_pct",
    *_MACHINE_PRODUCT_KEYS,
]
# Weight of the machine-level or product-level prior, as an equivalent number of shifts.
_PRIOR_WEIGHT = 10
# Values are binned at this step, so quartiles need only a small histogram for any group size.
_GRID_STEP = 0.005
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def shift_anomaly_detection(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Score every shift and product on stops, speed and scrap, and flag anomalies for review.

    Each ``*_z`` is a robust z-score relative to the peer group median, or null if the measure is
    missing. ``anomaly_score`` is their Euclidean norm, so several moderate deviations can together
    exceed the threshold. ``main_signal`` names the signal with the largest absolute z-score.

    ``peers`` counts the rows with the same machine and product. The smaller the group, the more its
    quartiles shrink towards the machine-level quartiles or, for scrap, the product-level ones.
    """
    star = open_star(spark, source)
    signal_exprs = (f"{signal.value} AS {name}" for name, signal in _SIGNALS.items())
    readings = materialize(
        _measures(star[FACT_OEE]).selectExpr(*_CONTEXT_COLUMNS, *signal_exprs)
    )

    join_keys = [_MACHINE_PRODUCT_KEYS]
    baselines = [
        _quartiles(
            readings,
            _MACHINE_PRODUCT_KEYS,
            _SIGNALS,
            "own",
            F.count("*").alias("peers"),
        )
    ]
    for dimension in (DIM_MACHINE, DIM_PRODUCT):
        signal_names = [
            name for name, signal in _SIGNALS.items() if signal.wider is dimension
        ]
        join_keys.append([dimension.key])
        prior_stats = _quartiles(readings, [dimension.key], signal_names, "wider")
        baselines.append(with_dimension_code(prior_stats, star, dimension))
    for keys, baseline in zip(
        join_keys,
        run_concurrently(spark, [partial(materialize, df) for df in baselines]),
    ):
        readings = readings.join(baseline, keys)

    z_scores = {f"{name}_z": _z_score(name) for name in _SIGNALS}
    abs_z_scores = {name: f"abs(coalesce({name}_z, 0))" for name in _SIGNALS}
    score = F.expr(
        f"sqrt({' + '.join(f'pow({abs_z}, 2)' for abs_z in abs_z_scores.values())})"
    )
    signal_structs = ", ".join(
        f"struct({abs_z} AS size, '{name}' AS name)"
        for name, abs_z in abs_z_scores.items()
    )
    return readings.withColumns(z_scores).select(
        "shift_log_id",
        "product_code",
        "machine_code",
        key_to_date().alias("shift_date"),
        "shift_type",
        "oee_pct",
        "peers",
        *z_scores,
        score.alias("anomaly_score"),
        F.expr(f"greatest({signal_structs}).name AS main_signal"),
        (score > threshold).alias("is_anomaly"),
    )


def _measures(fact: DataFrame) -> DataFrame:
    """Compute each OEE row's downtime fraction, scrap rate and shift-level speed.

    Speed is uncapped, so a piece count with an extra digit is detected. Each product's pace is
    normalised by its median in single-product shifts, so a wrong ideal cycle time is not flagged.
    """
    measures = materialize(
        fact.selectExpr(
            *_CONTEXT_COLUMNS,
            f"1 - availability_bp / {BASIS_POINT_SCALE} AS stopped_share",
            "try_divide(scrap_pieces, good_pieces + scrap_pieces) AS scrap_rate",
            "try_divide(total_pieces * double(ideal_cycle_time_sec), operating_time_sec) AS pace",
            "count(*) OVER (PARTITION BY shift_log_id) AS products",
        )
    )
    median_pace = (
        measures.filter("products = 1 AND pace > 0")
        .groupBy("product_key")
        .agg(F.exp(F.median(_round_to_grid(F.log("pace")))).alias("usual_pace"))
    )
    speed = F.expr(
        "sum(pace / coalesce(usual_pace, 1)) OVER (PARTITION BY shift_log_id)"
    )
    return measures.join(materialize(median_pace), "product_key", "left").withColumn(
        "speed", speed
    )


def _round_to_grid(value: Column) -> Column:
    return F.rint(value / _GRID_STEP) * _GRID_STEP


def _quartiles(
    readings: DataFrame,
    group_keys: Sequence[str],
    signals: Iterable[str],
    prefix: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's ``quartiles`` and ``size`` per signal, as ``<prefix>_<signal>``."""

    def aggregate_signal(name: str) -> Column:
        quartiles = F.percentile(_round_to_grid(F.col(name)), [0.25, 0.5, 0.75]).alias(
            "quartiles"
        )
        return F.struct(quartiles, F.count(name).alias("size")).alias(
            f"{prefix}_{name}"
        )

    return readings.groupBy(*group_keys).agg(
        *map(aggregate_signal, signals), *extra_aggs
    )


def _z_score(name: str) -> Column:
    group_stats = F.col(f"own_{name}")
    prior_stats = F.col(f"wider_{name}")
    weight = group_stats["size"] / (group_stats["size"] + _PRIOR_WEIGHT)
    q1, median, q3 = (
        weight * group_stats["quartiles"][i]
        + (1 - weight) * prior_stats["quartiles"][i]
        for i in range(3)
    )
    robust_std = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_SIGNALS[name].min_spread))
    return (F.col(name) - median) / robust_std
