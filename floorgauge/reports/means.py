"""Means of the four OEE ratios, carried as sums and counts until the final step.

Means are always unweighted over fact rows. Carrying sums lets a report pre-aggregate the fact
table before joining dimensions or rolling up, without taking a mean of means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.functions.ratios import RATIOS, mean_fraction
from floorgauge.functions.times import key_to_date
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.sources.model import DIM_MACHINE, FACT_OEE
from floorgauge.sources.tables import Tables

# The common benchmark for world-class OEE.
TARGET_OEE = 0.85

MEAN_COLUMNS = ["fact_rows", *(f"avg_{ratio}" for ratio in RATIOS)]


def oee_total_exprs() -> list[Column]:
    """Build aggregates over OEE rows: ``fact_rows`` and each ``<ratio>_sum`` in basis points."""
    sum_exprs = (F.expr(f"sum({ratio}_bp) AS {ratio}_sum") for ratio in RATIOS)
    return [F.expr("count(*) AS fact_rows"), *sum_exprs]


def merged_total_exprs() -> list[Column]:
    """Build aggregates that roll up ``oee_total_exprs`` results, keeping the same columns."""
    sum_exprs = (F.expr(f"sum({ratio}_sum) AS {ratio}_sum") for ratio in RATIOS)
    return [F.expr("coalesce(sum(fact_rows), 0) AS fact_rows"), *sum_exprs]


def mean(ratio: str = "oee") -> Column:
    """Compute the mean of one ratio from the ``oee_total_exprs`` columns."""
    return mean_fraction(f"{ratio}_sum", "fact_rows")


def oee_mean_exprs() -> list[Column]:
    """Build the ``MEAN_COLUMNS`` expressions from the ``oee_total_exprs`` columns."""
    return [
        F.col("fact_rows"),
        *(mean(ratio).alias(f"avg_{ratio}") for ratio in RATIOS),
    ]


def aggregate_machine_totals(star: Tables, *attributes: str) -> DataFrame:
    """Aggregate OEE totals per machine, including its key, code and ``attributes``."""
    machine_totals_df = star[FACT_OEE].groupBy("machine_key").agg(*oee_total_exprs())
    return with_dimension_code(machine_totals_df, star, DIM_MACHINE, *attributes)


def aggregate_daily_totals(star: Tables) -> DataFrame:
    """Aggregate OEE totals per ``machine_key`` and ``shift_date``.

    Each machine has at most one row per day, so windows partitioned by machine stay small.
    """
    daily_totals_df = (
        star[FACT_OEE].groupBy("machine_key", "date_key").agg(*oee_total_exprs())
    )
    return daily_totals_df.withColumn("shift_date", key_to_date())
