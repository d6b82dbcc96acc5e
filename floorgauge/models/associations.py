"""Association rules for stop reasons and defect types that co-occur in a shift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.operators.combine import union_by_name
from floorgauge.plans.lookups import with_dimension_code, with_dimension_key
from floorgauge.plans.summaries import get_stop_intervals
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_SCRAP_REASON,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, open_tables


def stop_defect_associations(
    spark: SparkSession, source: Source, min_shifts: int = 5
) -> DataFrame:
    """Mine association rules of the form "shifts with this stop also have this defect".

    ``confidence`` is P(defect | stop), and ``lift`` is the confidence divided by P(defect).
    """
    tables = open_tables(spark, source)
    stops = get_stop_intervals(tables).withColumnRenamed(
        "downtime_reason_code", "reason_code"
    )
    defects = tables[QUALITY_LOG].filter("scrap_pieces > 0")
    events = union_by_name(
        [
            with_dimension_key(stops, tables, DIM_DOWNTIME_REASON).select(
                "shift_log_id", "reason_key"
            ),
            with_dimension_key(defects, tables, DIM_SCRAP_REASON).select(
                "shift_log_id", "scrap_reason_key"
            ),
        ]
    )
    # Avoid a many-to-many join of log rows: aggregate each shift into two sets, bounded by the
    # number of reason codes, then count the shifts for each distinct pair of sets.
    itemset_counts = materialize(
        events.groupBy("shift_log_id")
        .agg(
            F.expr("sort_array(collect_set(reason_key)) AS reasons"),
            F.expr("sort_array(collect_set(scrap_reason_key)) AS defects"),
        )
        .groupBy("reasons", "defects")
        .count()
    )
    reason_expr = "explode(reasons) AS reason_key"
    defect_expr = "explode(defects) AS scrap_reason_key"

    def count_shifts(output_col: str, *explode_exprs: str) -> DataFrame:
        exploded = itemset_counts
        for expr in explode_exprs:
            exploded = exploded.selectExpr("*", expr)
        group_keys = exploded.columns[len(itemset_counts.columns) :]
        return exploded.groupBy(*group_keys).agg(F.sum("count").alias(output_col))

    rules = (
        count_shifts("both_shifts", reason_expr, defect_expr)
        .filter(F.col("both_shifts") >= min_shifts)
        .join(count_shifts("reason_shifts", reason_expr), "reason_key")
        .join(count_shifts("defect_shifts", defect_expr), "scrap_reason_key")
        .withColumn("all_shifts", tables[SHIFT_LOG].selectExpr("count(*)").scalar())
    )
    rules_with_codes = with_dimension_code(
        with_dimension_code(rules, tables, DIM_DOWNTIME_REASON),
        tables,
        DIM_SCRAP_REASON,
    )
    return rules_with_codes.selectExpr(
        "reason_code",
        "scrap_reason_code",
        "both_shifts",
        "both_shifts / reason_shifts AS confidence",
        "both_shifts / reason_shifts / (defect_shifts / all_shifts) AS lift",
    )
