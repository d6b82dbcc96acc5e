"""OEE trend reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgauge.functions.ratios import BASIS_POINT_SCALE, mean_fraction
from floorgauge.functions.times import date_key_of, key_to_month, month_label
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.reports.means import (
    TARGET_OEE,
    aggregate_daily_totals,
    mean,
    merged_total_exprs,
    oee_total_exprs,
)
from floorgauge.sources.model import DIM_MACHINE, DIM_PRODUCT, FACT_OEE
from floorgauge.sources.tables import Source


def oee_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly mean OEE overall and per machine, shift and product.

    Each row includes the change since the first month of its series.
    """
    star = open_star(spark, source)
    dimension_cols = ["machine_key", "product_key", "shift_type"]
    grouping_sets = [
        ["month_key"],
        *([column, "month_key"] for column in dimension_cols),
    ]
    scope_expr = """
        CASE WHEN machine_key IS NOT NULL THEN 'machine'
             WHEN product_key IS NOT NULL THEN 'product'
             WHEN shift_type IS NOT NULL THEN 'shift'
             ELSE 'all' END"""
    trend_window = Window.partitionBy("scope", "member").orderBy("month_key")
    return (
        star[FACT_OEE]
        .withColumn("month_key", key_to_month())
        .groupingSets(grouping_sets, *dimension_cols, "month_key")
        .agg(*oee_total_exprs())
        .join(star[DIM_PRODUCT], "product_key", "left")
        .join(star[DIM_MACHINE], "machine_key", "left")
        .select(
            F.expr(f"{scope_expr} AS scope"),
            F.expr("coalesce(machine_code, product_code, shift_type, 'all') AS member"),
            "month_key",
            month_label().alias("month_year"),
            "fact_rows",
            mean().alias("avg_oee"),
        )
        .withColumn(
            "change_since_first",
            F.col("avg_oee") - F.first("avg_oee").over(trend_window),
        )
    )


def rolling_oee(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each machine's OEE per working day and over the trailing 7 and 28 calendar days."""

    def rolling_mean(days: int) -> Column:
        window_clause = f"""OVER (PARTITION BY machine_key ORDER BY day_number
                           RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"""
        return mean_fraction(
            f"sum(oee_sum) {window_clause}", f"sum(fact_rows) {window_clause}"
        )

    star = open_star(spark, source)
    metrics = {
        "day_oee": mean(),
        "oee_7d": rolling_mean(7),
        "oee_28d": rolling_mean(28),
    }
    daily_df = aggregate_daily_totals(star).withColumn(
        "day_number", F.unix_date("shift_date")
    )
    return with_dimension_code(daily_df.withColumns(metrics), star, DIM_MACHINE).select(
        "machine_code", "shift_date", "fact_rows", *metrics
    )


def below_target_streaks(
    spark: SparkSession,
    source: Source,
    target_oee: float = TARGET_OEE,
    min_days: int = 3,
) -> DataFrame:
    """Find streaks of at least ``min_days`` working days on which a machine was below target.

    Days without production neither break nor extend a streak. ``is_open`` marks ongoing streaks.
    """
    star = open_star(spark, source)
    machine_window = Window.partitionBy("machine_key").orderBy("shift_date")
    met_target = F.col("oee_sum") >= F.col("fact_rows") * round(
        target_oee * BASIS_POINT_SCALE
    )
    # Gaps and islands: days in the same streak share the running count of on-target days.
    streaks_df = (
        aggregate_daily_totals(star)
        .withColumns(
            {
                "good_days": F.count_if(met_target).over(machine_window),
                "is_last": F.lead("shift_date").over(machine_window).isNull(),
            }
        )
        .filter(~met_target)
        .groupBy("machine_key", "good_days")
        .agg(
            F.min("shift_date").alias("first_date"),
            F.max("shift_date").alias("last_date"),
            F.count("*").cast("int").alias("working_days"),
            F.bool_or("is_last").alias("is_open"),
            *merged_total_exprs(),
        )
        .filter(F.col("working_days") >= min_days)
        .withColumn("avg_oee", mean())
    )
    return with_dimension_code(streaks_df, star, DIM_MACHINE).select(
        "machine_code", "first_date", "last_date", "working_days", "avg_oee", "is_open"
    )


def maintenance_effect(
    spark: SparkSession, source: Source, started_on: date = date(2026, 3, 1)
) -> DataFrame:
    """Compare each machine's mean OEE before and after the start of an initiative.

    A change is considered significant if it exceeds two standard errors.
    """
    star = open_star(spark, source)
    start_key = date_key_of(started_on)

    def period_stat_exprs(period: str, condition: str) -> list[Column]:
        period_oee = f"IF({condition}, oee_bp, NULL)"
        return [
            F.expr(f"count({period_oee}) AS rows_{period}"),
            F.expr(f"var_samp({period_oee}) AS variance_{period}"),
            F.expr(f"sum({period_oee}) AS sum_{period}"),
        ]

    period_stats_df = (
        star[FACT_OEE]
        .groupBy("machine_key")
        .agg(
            *period_stat_exprs("before", f"date_key < {start_key}"),
            *period_stat_exprs("after", f"date_key >= {start_key}"),
        )
    )
    std_error = f"sqrt(variance_before / rows_before + variance_after / rows_after) / {BASIS_POINT_SCALE}"
    verdict_expr = """
        CASE WHEN std_error IS NULL THEN 'unknown'
             WHEN oee_after - oee_before > 2 * std_error THEN 'better'
             WHEN oee_before - oee_after > 2 * std_error THEN 'worse'
             ELSE 'unchanged' END"""
    return (
        with_dimension_code(period_stats_df, star, DIM_MACHINE)
        .select(
            "machine_code",
            "rows_before",
            "rows_after",
            mean_fraction("sum_before", "rows_before").alias("oee_before"),
            mean_fraction("sum_after", "rows_after").alias("oee_after"),
            F.expr(
                f"IF(least(rows_before, rows_after) >= 2, {std_error}, NULL) AS std_error"
            ),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )
