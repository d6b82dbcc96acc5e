"""Weibull model of each machine's time between failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import HOUR
from floorgauge.operators.ordered import with_running_aggregates, max_before
from floorgauge.plans.lookups import with_known_machine
from floorgauge.plans.summaries import classify_stops
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, open_tables

# ``depth`` is the group's maximum log value minus the row's log value, scaled to a mean of 1.
# Binning depths at this resolution changes the fit by a relative error below 1e-8.
_BINS_PER_UNIT = 2048
# Values beyond this depth have a weight below e^-64 in the fit, so they are clipped into one bin.
_MAX_DEPTH = 64
_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-11


def failure_weibull_fit(
    spark: SparkSession, source: Source, min_gaps: int = 10
) -> DataFrame:
    """Fit a Weibull distribution to the hours between each machine's failures.

    A shape above 1 indicates wear-out, near 1 random failures, and below 1 clustered failures.
    """
    tables = open_tables(spark, source)
    failures = with_known_machine(classify_stops(tables).filter("is_failure"), tables)
    starts = failures.select(
        "machine_code", F.unix_micros("start_time").alias("start")
    ).distinct()
    gaps = (
        with_running_aggregates(
            starts, ["machine_code"], ["start"], {"previous": max_before("start")}
        )
        .dropna(subset="previous")
        .selectExpr("machine_code", f"(start - previous) / {HOUR} AS hours")
    )
    return fit_weibull(gaps, "machine_code", "hours", min_gaps).selectExpr(
        "machine_code", "size AS gaps", "shape", "scale AS scale_hours"
    )


def fit_weibull(df: DataFrame, by: str, value: str, min_size: int) -> DataFrame:
    """Return the maximum-likelihood ``shape`` and ``scale`` for each group of positive values.

    Groups with fewer than ``min_size`` rows or zero variance are excluded. Each group is first
    aggregated into a bounded histogram, so the solver runs within one row regardless of group size.
    The query fails if a fit does not converge.
    """
    log_values = materialize(df.select(by, F.log(value).alias("log_value")))
    group_stats = materialize(
        log_values.groupBy(by)
        .agg(
            F.count("*").alias("size"),
            F.min("log_value").alias("bottom"),
            F.max("log_value").alias("top"),
            F.expr("max(log_value) - avg(log_value) AS spread"),
        )
        .filter(f"size >= {min_size} AND bottom < top AND spread > 0")
    )
    bin_number = F.expr(f"floor(depth * {_BINS_PER_UNIT})")
    return (
        log_values.join(group_stats, by)
        .withColumn("depth", F.expr(f"least((top - log_value) / spread, {_MAX_DEPTH})"))
        # Grouping directly on the join key would prevent Spark's skew join optimisation.
        .groupBy(F.struct(*group_stats.columns).alias("span"), bin_number)
        .agg(
            F.expr(
                "struct(count(*) AS size, avg(depth) AS mean, var_pop(depth) AS variance) bin"
            )
        )
        .groupBy("span")
        .agg(F.collect_list("bin").alias("bins"))
        .select("span.*", "bins")
        .withColumn("fit", _maximise_likelihood(by))
        .selectExpr(
            by,
            "size",
            "fit.shape / spread AS shape",
            "exp(top + ln(fit.weight / size) * spread / fit.shape) AS scale",
        )
    )


def _maximise_likelihood(by: str) -> Column:
    """Solve for the shape parameter on the normalised ``depth`` scale using Newton's method.

    The likelihood is maximised where 1 / shape plus the mean depth, weighted by
    exp(-shape * depth), equals 1. The root lies between 1 and 1 + ln(size).
    """

    def make_state(shape: Column, weight: Column, step: Column) -> Column:
        return F.struct(
            shape.alias("shape"), weight.alias("weight"), step.alias("step")
        )

    def update_state(state: Column, _: Column) -> Column:
        shape = state["shape"]

        def add_bin(sums: Column, bin_stats: Column) -> Column:
            mean_offset = shape * bin_stats["variance"]
            weight = bin_stats["size"] * F.exp(
                shape * (mean_offset / 2 - bin_stats["mean"])
            )
            depth = bin_stats["mean"] - mean_offset
            return F.array(
                sums[0] + weight, sums[1] + weight * depth, sums[2] + weight * depth**2
            )

        def apply_newton_step(sums: Column) -> Column:
            mean = sums[1] / sums[0]
            step = (1 / shape + mean - 1) / (shape**-2 + sums[2] / sums[0] - mean**2)
            clamped_shape = F.least(
                F.greatest(shape + step, F.lit(1.0)), 1 + F.log("size")
            )
            return make_state(clamped_shape, sums[0], step)

        next_state = F.aggregate(
            "bins", F.array_repeat(F.lit(0.0), 3), add_bin, apply_newton_step
        )
        return F.when(F.abs(state["step"]) > _TOLERANCE, next_state).otherwise(state)

    def check_convergence(state: Column) -> Column:
        message = F.format_string("the Weibull fit for %s did not converge", by)
        return F.when(F.abs(state["step"]) <= _TOLERANCE, state).otherwise(
            F.raise_error(message)
        )

    steps = F.sequence(F.lit(1), F.lit(_MAX_NEWTON_STEPS))
    return F.aggregate(
        steps,
        make_state(F.lit(1.0), F.lit(0.0), F.lit(1.0)),
        update_state,
        check_convergence,
    )
