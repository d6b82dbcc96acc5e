"""Scrap rate prediction by product, machine and shift."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.models import DEFAULT_CUTOFF
from floorgauge.operators.combine import run_concurrently, union_by_name
from floorgauge.operators.regression import backfit
from floorgauge.plans.lookups import with_dimension_key
from floorgauge.plans.summaries import SHIFT_PRODUCT_KEY, classify_stops
from floorgauge.sources.model import (
    DIM_MACHINE,
    DIM_PRODUCT,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, Tables, open_tables

_FACTORS = ["machine_code", "product_code", "conditions"]
# Half-life of the exponential decay applied to a run's training weight.
_HALF_LIFE_DAYS = 30
# Weight of the prior that shrinks each effect towards an average run.
_PRIOR_WEIGHT = 1.5
_SWEEPS = 4


def scrap_rate_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the typical scrap rate for each inspected shift and product from ``cutoff`` on.

    The model is multiplicative, with factors for the machine, the product and the run conditions
    (shift type, mid-shift start and breakdown). It is fitted on the log scale so that outliers do
    not inflate the prediction. Levels not seen before ``cutoff`` get a multiplier of 1.
    """
    runs = materialize(_inspected_runs(open_tables(spark, source)))
    training_runs = runs.filter(F.col("shift_date") < cutoff)
    latest_date = training_runs.agg(F.max("shift_date")).scalar()
    cells = (
        training_runs.withColumn(
            "weight", 0.5 ** (F.datediff(latest_date, "shift_date") / _HALF_LIFE_DAYS)
        )
        .groupBy(*_FACTORS)
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr(
                "sum(weight * ln((scrap_pieces + 0.5D) / (inspected_pieces + 1))) AS total"
            ),
        )
    )
    fit = backfit(cells, _FACTORS[0], _FACTORS[1:], _SWEEPS, _PRIOR_WEIGHT)
    effects = run_concurrently(
        spark, [partial(materialize, fit.effects(name)) for name in _FACTORS]
    )

    scoring_runs = runs.filter(F.col("shift_date") >= cutoff)
    log_rate = F.lit(fit.mean)
    for factor, factor_effects in zip(_FACTORS, effects):
        scoring_runs = scoring_runs.join(
            factor_effects.drop("weight", "total"), factor, "left"
        )
        log_rate += F.zeroifnull(f"{factor}_effect")
    predicted_rate = F.least(F.exp(log_rate), F.lit(1.0)).alias("predicted_rate")
    return scoring_runs.select(
        *SHIFT_PRODUCT_KEY, "inspected_pieces", "scrap_pieces", predicted_rate
    )


def _inspected_runs(tables: Tables) -> DataFrame:
    run_totals = (
        union_by_name([tables[PRODUCTION_LOG], tables[QUALITY_LOG]])
        .groupBy(*SHIFT_PRODUCT_KEY)
        .agg(
            F.expr("min(start_time) AS run_start"),
            F.expr("sum(good_pieces) + sum(scrap_pieces) AS inspected_pieces"),
            F.expr("sum(scrap_pieces) AS scrap_pieces"),
        )
        .filter("run_start IS NOT NULL AND inspected_pieces > 0")
    )
    failures = (
        classify_stops(tables).filter("is_failure").select("shift_log_id", "is_failure")
    )
    conditions_sql = """concat_ws(', ',
        shift_type,
        IF(run_start > shift_start_time, 'late start', NULL),
        IF(is_failure, 'breakdown', NULL))"""
    return (
        with_dimension_key(run_totals, tables, DIM_PRODUCT)
        .join(
            with_dimension_key(tables[SHIFT_LOG], tables, DIM_MACHINE), "shift_log_id"
        )
        .join(failures.distinct(), "shift_log_id", "left")
        .withColumn("conditions", F.expr(conditions_sql))
        .select(
            "shift_log_id", "shift_date", *_FACTORS, "inspected_pieces", "scrap_pieces"
        )
    )
