"""Approximate metrics computed from fixed-size sketches that can be merged across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import key_to_month, month_key
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    FACT_DOWNTIME,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.tables import Source, open_tables

# The rank error of a quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000
# 2^12 HyperLogLog registers give a standard error of about 1.6%.
_SKETCH_BITS = 12


def approx_stop_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 of unplanned stop duration in minutes per reason and month."""
    star = open_star(spark, source)
    minutes = F.expr("centiminutes / 100")
    quantiles_df = (
        star[FACT_DOWNTIME]
        .filter("NOT is_planned")
        .groupBy("reason_key", key_to_month().alias("month_key"))
        .agg(
            F.count("*").alias("stops"),
            F.percentile_approx(minutes, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return with_dimension_code(quantiles_df, star, DIM_DOWNTIME_REASON).selectExpr(
        "reason_code",
        "month_key",
        "stops",
        "quantiles[0] AS p50_min",
        "quantiles[1] AS p90_min",
        "quantiles[2] AS p99_min",
    )


def approx_product_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct shifts, machines and operators per product, to size a quality hold.

    The row with a null month is the rollup over all months, merged from the monthly sketches.
    """
    tables = open_tables(spark, source)
    distinct_cols = {
        "shifts": "shift_log_id",
        "machines": "machine_code",
        "operators": "operator_id",
    }
    # Hash the values first: HLL sketches ignore empty strings, which must be counted here.
    sketch_exprs = (
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS}) AS {name}"
        for name, column in distinct_cols.items()
    )
    group_cols = ["product_code", "month_key"]
    return (
        tables[PRODUCTION_LOG]
        .join(tables[SHIFT_LOG], "shift_log_id")
        .groupBy("product_code", month_key("shift_date").alias("month_key"))
        .agg(F.count("*").alias("runs"), *map(F.expr, sketch_exprs))
        .groupingSets([group_cols, ["product_code"]], *group_cols)
        .agg(
            F.sum("runs").alias("runs"),
            *(F.hll_union_agg(name).alias(name) for name in distinct_cols),
        )
        # Union each sketch with itself so the estimate is deterministic regardless of input order.
        .withColumns(
            {
                name: F.hll_sketch_estimate(F.hll_union(name, name))
                for name in distinct_cols
            }
        )
    )


def approx_heavy_scrap_sources(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return product-defect pairs that each account for at least ``min_share`` of classified scrap.

    Partial aggregation reduces the log as effectively as a sketch, so the results are exact.
    """
    quality_df = open_tables(spark, source)[QUALITY_LOG]
    scrap_df = quality_df.filter("scrap_pieces > 0 AND scrap_reason_code IS NOT NULL")
    pair_totals_df = scrap_df.groupBy("product_code", "scrap_reason_code").agg(
        F.sum("scrap_pieces").alias("scrap_estimate")
    )
    total_scrap = pair_totals_df.agg(F.sum("scrap_estimate")).scalar()
    return pair_totals_df.withColumn("total_scrap", total_scrap).filter(
        F.col("scrap_estimate") / F.col("total_scrap") >= min_share
    )
