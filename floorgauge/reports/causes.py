"""Reports that rank the causes of downtime and scrap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgauge.operators.combine import union_with_label
from floorgauge.operators.ranking import pareto, rank_all, rank_within
from floorgauge.plans.facts import open_events, open_star
from floorgauge.plans.lookups import with_dimension_code, with_dimension_key
from floorgauge.reports.means import TARGET_OEE, aggregate_machine_totals, mean
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DIM_PRODUCT,
    DIM_SCRAP_REASON,
    FACT_DOWNTIME,
    FACT_SCRAP,
    QUALITY_LOG,
)
from floorgauge.sources.schema import Dimension
from floorgauge.sources.tables import Source, Tables, open_tables


def unplanned_minutes(star: Tables, *group_by: Column | str) -> DataFrame:
    """Return the number of unplanned ``stops`` and their total ``minutes`` per group."""
    return (
        star[FACT_DOWNTIME]
        .filter("NOT is_planned")
        .groupBy(*group_by)
        .agg(*stop_count_and_minutes_exprs())
    )


def stop_count_and_minutes_exprs() -> list[Column]:
    """Return aggregates that count individual stops and sum their rounded durations."""
    minutes = F.expr("CAST(sum(centiminutes) * 0.01 AS DECIMAL(20, 2)) AS minutes")
    return [F.expr("count(*) AS stops"), minutes]


def total_minutes_expr() -> Column:
    """Return an aggregate that sums ``minutes``, preserving the column name and type."""
    return F.expr("CAST(sum(minutes) AS DECIMAL(20, 2)) AS minutes")


def aggregate_scrap_pieces(star: Tables, *group_by: Column | str) -> DataFrame:
    """Sum ``scrap_pieces`` with a known defect type per group."""
    return (
        star[FACT_SCRAP]
        .groupBy(*group_by)
        .agg(F.sum("scrap_pieces").alias("scrap_pieces"))
    )


def _expand_reason_levels(
    by_reason: DataFrame, star: Tables, reason_dim: Dimension
) -> DataFrame:
    stack_expr = (
        f"stack(2, 'reason', {reason_dim.code}, 'category', category) AS (level, cause)"
    )
    return with_dimension_code(by_reason, star, reason_dim, "category").selectExpr(
        "*", stack_expr
    )


def downtime_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank downtime reasons and their categories by unplanned minutes."""
    star = open_events(spark, source)
    causes = (
        _expand_reason_levels(
            unplanned_minutes(star, "reason_key"), star, DIM_DOWNTIME_REASON
        )
        .groupBy("level", "cause")
        .agg(F.sum("stops").alias("stops"), total_minutes_expr())
    )
    return pareto(causes, ["level"], "minutes", "cause")


def scrap_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank defect types and their categories by scrap pieces."""
    star = open_events(spark, source)
    causes = (
        _expand_reason_levels(
            aggregate_scrap_pieces(star, "scrap_reason_key"), star, DIM_SCRAP_REASON
        )
        .groupBy("level", "cause")
        .agg(F.sum("scrap_pieces").alias("scrap_pieces"))
    )
    return pareto(causes, ["level"], "scrap_pieces", "cause")


def pareto_top_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top two causes' share of downtime and scrap. A null machine means all machines."""
    star = open_star(spark, source)

    def select_cause_amounts(
        totals: DataFrame, reason_dim: Dimension, measure: str
    ) -> DataFrame:
        enriched = with_dimension_code(totals, star, reason_dim)
        return enriched.selectExpr(
            "machine_key", f"{reason_dim.code} AS cause", f"{measure} AS amount"
        )

    downtime = unplanned_minutes(star, "machine_key", "reason_key")
    scrap = aggregate_scrap_pieces(star, "machine_key", "scrap_reason_key")
    by_machine = union_with_label(
        "measure",
        {
            "downtime": select_cause_amounts(downtime, DIM_DOWNTIME_REASON, "minutes"),
            "scrap": select_cause_amounts(scrap, DIM_SCRAP_REASON, "scrap_pieces"),
        },
    )
    group_keys = ["measure", "machine_code"]
    causes = (
        with_dimension_code(by_machine, star, DIM_MACHINE)
        .groupingSets(
            [[*group_keys, "cause"], ["measure", "cause"]], *group_keys, "cause"
        )
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        pareto(causes, group_keys, "amount", "cause")
        .filter("pareto_rank <= 2")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(IF(pareto_rank = 1, cause, NULL)) AS first_code"),
            F.expr("max(IF(pareto_rank = 2, cause, NULL)) AS second_code"),
            F.expr("max(running_share) AS top_share"),
        )
    )


def maintenance_priority(
    spark: SparkSession, source: Source, target_oee: float = TARGET_OEE
) -> DataFrame:
    """Rank machines by ascending OEE, with their shortfall and top unplanned downtime reason."""
    star = open_star(spark, source)
    by_reason = unplanned_minutes(star, "machine_key", "reason_key")
    top_reasons = (
        with_dimension_code(by_reason, star, DIM_DOWNTIME_REASON)
        .withColumn("place", rank_within(["machine_key"], "minutes", "reason_code"))
        .filter("place = 1")
    )
    machines = aggregate_machine_totals(star).join(top_reasons, "machine_key", "left")
    metrics = machines.select(
        "machine_code", mean().alias("avg_oee"), "reason_code", "minutes"
    )
    return rank_all(metrics, ["avg_oee", "machine_code"], "priority").select(
        "machine_code",
        "avg_oee",
        F.greatest(target_oee - F.col("avg_oee"), F.lit(0.0)).alias("shortfall"),
        "priority",
        F.col("reason_code").alias("top_reason_code"),
        F.col("minutes").alias("top_reason_minutes"),
    )


def reject_rate_by_defect(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's reject rate by defect type.

    Scrap without a known type is ``unclassified``, so a product's rates sum to its overall rate.
    """
    tables = open_tables(spark, source)
    sum_exprs = [F.sum(name).alias(name) for name in ("good_pieces", "scrap_pieces")]
    raw_totals = (
        tables[QUALITY_LOG].groupBy("product_code", "scrap_reason_code").agg(*sum_exprs)
    )
    defect = F.expr(
        "IF(scrap_reason_key IS NULL, 'unclassified', scrap_reason_code) AS defect"
    )
    inspected = F.expr("sum(good_pieces + scrap_pieces)").over(
        Window.partitionBy("product_code")
    )
    return (
        with_dimension_key(raw_totals, tables, DIM_PRODUCT)
        .join(tables[DIM_SCRAP_REASON], "scrap_reason_code", "left")
        .groupBy("product_code", defect)
        .agg(*sum_exprs)
        .select(
            "product_code",
            "defect",
            "scrap_pieces",
            inspected.alias("inspected_pieces"),
        )
        .filter("scrap_pieces > 0")
        .withColumns(
            {
                "reject_rate": F.expr("scrap_pieces / inspected_pieces"),
                "defect_rank": rank_within(["product_code"], "scrap_pieces", "defect"),
            }
        )
    )
