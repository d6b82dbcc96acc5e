"""Reports comparing mean OEE and its three factors by machine, shift, product and operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.ratios import FACTORS, mean_fraction
from floorgauge.functions.times import key_to_month
from floorgauge.operators.ranking import rank_all, rank_within
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.reports.means import (
    aggregate_machine_totals,
    mean,
    oee_mean_exprs,
    merged_total_exprs,
    oee_total_exprs,
)
from floorgauge.sources.model import (
    DIM_MACHINE,
    DIM_PRODUCT,
    FACT_OEE,
    MACHINE_TIERS,
    SHIFT_LOG,
)
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source

# Plant hierarchy levels from the top down, each mapped to its identifying column.
_HIERARCHY = {
    "plant": "plant_name",
    "workshop": "workshop_name",
    "line": "line_name",
    "machine": "machine_code",
}


def kpi_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean OEE, availability, performance and quality across all OEE fact rows."""
    return (
        open_star(spark, source)[FACT_OEE]
        .agg(*oee_total_exprs())
        .select(*oee_mean_exprs())
    )


def oee_by_machine(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean KPIs per machine, ranked by descending OEE with ties broken by machine code."""
    machines = aggregate_machine_totals(open_star(spark, source), "machine_name")
    metrics = machines.select("machine_code", "machine_name", *oee_mean_exprs())
    return rank_all(metrics, [F.desc("avg_oee"), "machine_code"], "oee_rank")


def oee_by_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean KPIs for each of the three shift types."""
    by_shift = (
        open_star(spark, source)[FACT_OEE].groupBy("shift_type").agg(*oee_total_exprs())
    )
    return by_shift.select("shift_type", *oee_mean_exprs())


def oee_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean KPIs for each product with recorded production."""
    star = open_star(spark, source)
    by_product = star[FACT_OEE].groupBy("product_key").agg(*oee_total_exprs())
    enriched = with_dimension_code(
        by_product, star, DIM_PRODUCT, "product_name", "category"
    )
    return enriched.select(
        "product_code", "product_name", "category", *oee_mean_exprs()
    )


def monthly_machine_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean KPIs per machine and month."""
    star = open_star(spark, source)
    month = key_to_month().alias("month_key")
    monthly = star[FACT_OEE].groupBy("machine_key", month).agg(*oee_total_exprs())
    return with_dimension_code(monthly, star, DIM_MACHINE).select(
        "machine_code", "month_key", *oee_mean_exprs()
    )


def weakest_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's lowest OEE factor. Ties resolve to availability, then performance."""
    min_sum = f"least({', '.join(f'{factor}_sum' for factor in FACTORS)})"
    cases = " ".join(f"WHEN {factor}_sum THEN '{factor}'" for factor in FACTORS)
    weakest = F.expr(f"CASE {min_sum} {cases} END AS weakest_factor")
    return aggregate_machine_totals(open_star(spark, source)).select(
        "machine_code", *oee_mean_exprs(), weakest
    )


def plant_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up mean KPIs by plant, workshop, line and machine, keyed by the full hierarchy path."""
    path = list(_HIERARCHY.values())
    level = F.coalesce(
        *(
            F.when(F.grouping(column) == 0, name)
            for name, column in reversed(_HIERARCHY.items())
        )
    )
    return (
        aggregate_machine_totals(open_star(spark, source), *path[:-1])
        .groupingSets([path[: depth + 1] for depth in range(len(path))], *path)
        .agg(level.alias("level"), *merged_total_exprs())
        .select("level", *path, *oee_mean_exprs())
    )


def get_latest_tiers(ratings: DataFrame) -> DataFrame:
    """Return each machine's latest tier. Null dates sort as oldest; ties take the smallest tier."""
    sort_key = "struct(assigned_on IS NULL, -unix_date(assigned_on), tier)"
    valid_ratings = ratings.dropna(subset=["machine_code", "tier"])
    return valid_ratings.groupBy("machine_code").agg(
        F.expr(f"min({sort_key}).tier AS tier")
    )


def oee_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean KPIs per planner-assigned tier, with its OEE gap to the best machine overall."""
    star = open_star(spark, source)
    tiers = materialize(
        aggregate_machine_totals(star)
        .join(get_latest_tiers(star[MACHINE_TIERS]), "machine_code", "left")
        .groupBy(F.expr("coalesce(tier, 'unrated') AS tier"))
        .agg(
            F.count("*").alias("machines"),
            F.max(mean()).alias("best_oee"),
            *merged_total_exprs(),
        )
    )
    best_oee = tiers.agg(F.max("best_oee")).scalar()
    return tiers.select(
        "tier", "machines", *oee_mean_exprs(), (best_oee - mean()).alias("gap_to_best")
    )


def best_machines_per_product(
    spark: SparkSession, source: Source, top: int = 3, min_rows: int = 5
) -> DataFrame:
    """Return the ``top`` machines by mean OEE for each product.

    Only machines that ran the product in at least ``min_rows`` shifts are ranked.
    """
    star = open_star(spark, source)
    totals = (
        star[FACT_OEE].groupBy("product_key", "machine_key").agg(*oee_total_exprs())
    )
    top_machines = (
        with_dimension_code(
            totals.filter(F.col("fact_rows") >= min_rows), star, DIM_MACHINE
        )
        .withColumn("avg_oee", mean())
        .withColumn(
            "machine_rank", rank_within(["product_key"], "avg_oee", "machine_code")
        )
        .filter(F.col("machine_rank") <= top)
    )
    return with_dimension_code(top_machines, star, DIM_PRODUCT).select(
        "product_code", "machine_code", "machine_rank", "fact_rows", "avg_oee"
    )


def operator_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each operator's mean OEE with the weighted baseline of the machines they operated.

    The baseline avoids penalizing operators for working on underperforming machines.
    """
    star = open_star(spark, source)
    # Each shift has one machine and one operator, so shift counts are additive across these groups.
    by_machine_operator = materialize(
        star[FACT_OEE]
        .groupBy("shift_log_id", "machine_key")
        .agg(*oee_total_exprs())
        .join(
            star[SHIFT_LOG].select("shift_log_id", "operator_id"),
            "shift_log_id",
            "left",
        )
        .groupBy("machine_key", "operator_id")
        .agg(F.count("*").alias("shifts"), *merged_total_exprs())
        .select("machine_key", "operator_id", "shifts", "fact_rows", "oee_sum")
    )
    mean_oee = mean_fraction("sum(oee_sum)", "sum(fact_rows)")
    machine_baselines = by_machine_operator.groupBy("machine_key").agg(
        mean_oee.alias("usual_oee")
    )
    return (
        by_machine_operator.filter("operator_id != ''")
        .join(materialize(machine_baselines), "machine_key")
        .groupBy("operator_id")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("sum(shifts) AS shifts"),
            F.expr("count(*) AS machines"),
            mean_oee.alias("avg_oee"),
            F.expr("sum(usual_oee * fact_rows) / sum(fact_rows) AS expected_oee"),
        )
    )
