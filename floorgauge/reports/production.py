"""Production reports: time losses, cycle time standards, changeovers and yield."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import MINUTE, SECOND, elapsed_micros, month_key
from floorgauge.operators.combine import union_by_name
from floorgauge.operators.ordered import (
    with_running_aggregates,
    max_before,
    running_sum,
    slices_needed,
)
from floorgauge.operators.ranking import exact_median
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import (
    with_dimension_code,
    with_dimension_key,
    with_known_machine,
)
from floorgauge.plans.summaries import compute_shift_durations
from floorgauge.sources.model import (
    DIM_MACHINE,
    DIM_PRODUCT,
    FACT_OEE,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, open_tables

# Shift time breakdown, as expressions in microseconds. The first entry is the sum of the others.
_WATERFALL = {
    "shift_sec": "shift_us",
    "planned_stop_sec": "shift_us - scheduled_us",
    "availability_loss_sec": "scheduled_us - operating_us",
    "performance_loss_sec": "operating_us - net_us",
    "quality_loss_sec": "net_us * (1 - good_share)",
    "productive_sec": "net_us * good_share",
}


def oee_loss_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each machine's monthly shift time into four losses and productive time.

    Unlike mean OEE, this counts every shift exactly once, including shifts with no production.
    Each loss is capped at the time remaining after the preceding losses.
    """
    tables = open_tables(spark, source)
    cycle_us = f"CAST(ideal_cycle_time_sec * {SECOND} AS DOUBLE)"
    shift_output_df = (
        union_by_name([tables[PRODUCTION_LOG], tables[QUALITY_LOG]])
        .groupBy("shift_log_id")
        .agg(
            F.expr(f"sum({cycle_us} * total_strokes * cavities) AS ideal_us"),
            F.expr("sum(good_pieces) AS good"),
            F.expr("sum(scrap_pieces) AS scrap"),
        )
    )
    monthly_df = (
        compute_shift_durations(tables)
        .join(shift_output_df, "shift_log_id", "left")
        .withColumns(
            {
                "scheduled_us": F.expr("greatest(0, shift_us - planned_us)"),
                "operating_us": F.expr(
                    "greatest(0, shift_us - planned_us - unplanned_us)"
                ),
                "good_share": F.expr("coalesce(try_divide(good, good + scrap), 0)"),
            }
        )
        .withColumn("net_us", F.expr("least(coalesce(ideal_us, 0), operating_us)"))
        .groupBy("machine_code", month_key("shift_date").alias("month_key"))
        .agg(
            *(
                F.expr(f"sum(double({duration_us})) / {SECOND} AS {name}")
                for name, duration_us in _WATERFALL.items()
            ),
            F.expr(
                "try_divide(sum(net_us * good_share), sum(double(scheduled_us))) weighted_oee"
            ),
        )
    )
    return with_dimension_key(monthly_df, tables, DIM_MACHINE).drop("machine_key")


def performance_cap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's performance by pieces and by strokes, without capping it at 1.

    A piece ratio far above 1 with a stroke ratio near 1 means the cycle standard is per stroke.
    """
    star = open_star(spark, source)
    cycle_fraction = "double(ideal_cycle_time_sec) / double(operating_time_sec)"
    cycle_totals_df = (
        star[FACT_OEE]
        .filter("operating_time_sec > 0")
        .groupBy("product_key", F.col("ideal_cycle_time_sec").alias("logged_cycle"))
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr(
                "count_if(total_pieces * ideal_cycle_time_sec > operating_time_sec) AS capped"
            ),
            F.expr(f"sum(total_pieces * {cycle_fraction}) AS piece_ratios"),
            F.expr(f"sum(total_strokes * {cycle_fraction}) AS stroke_ratios"),
        )
    )
    return (
        with_dimension_code(cycle_totals_df, star, DIM_PRODUCT, "ideal_cycle_time_sec")
        .groupBy("product_code")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("sum(capped) AS capped_rows"),
            F.expr(
                "sum(IF(logged_cycle = ideal_cycle_time_sec, 0, fact_rows)) off_standard_rows"
            ),
            F.expr("sum(piece_ratios) / sum(fact_rows) AS avg_piece_ratio"),
            F.expr("sum(stroke_ratios) / sum(fact_rows) AS avg_stroke_ratio"),
        )
    )


def changeover_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changeover count and median gap in minutes for each ordered product pair."""
    tables = open_tables(spark, source)
    run_cols = ["start_time", "production_log_id", "end_time", "product_code"]
    runs_df = with_known_machine(
        with_dimension_key(tables[PRODUCTION_LOG], tables, DIM_PRODUCT), tables
    )
    sequenced_df = with_running_aggregates(
        runs_df.select("machine_key", *run_cols),
        ["machine_key"],
        run_cols[:2],
        {"previous": max_before(F.struct(*run_cols))},
    )
    changeovers_df = materialize(
        sequenced_df.filter("previous.product_code != product_code").select(
            F.col("previous.product_code").alias("from_product"),
            F.col("product_code").alias("to_product"),
            "machine_key",
            F.greatest(
                elapsed_micros("previous.end_time", "start_time"), F.lit(0)
            ).alias("gap_us"),
        )
    )
    pair_cols = ["from_product", "to_product"]
    medians_df = exact_median(changeovers_df, pair_cols, "gap_us")
    return (
        changeovers_df.groupBy(*pair_cols)
        .agg(
            F.count("*").alias("changeovers"),
            F.count_distinct("machine_key").alias("machines"),
        )
        .join(medians_df, pair_cols)
        .selectExpr(
            *pair_cols,
            "changeovers",
            "machines",
            f"median / {MINUTE} AS median_gap_min",
        )
    )


def product_running_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute running good pieces, scrap and yield per product across all machines.

    Returns one row per quality log entry. Totals accumulate in order of shift start time, so
    late-arriving entries are counted in chronological order.
    """
    tables = open_tables(spark, source)
    quality_df = (
        tables[QUALITY_LOG]
        .join(tables[SHIFT_LOG], "shift_log_id")
        .select(
            "product_code",
            "shift_start_time",
            "quality_log_id",
            "good_pieces",
            "scrap_pieces",
        )
    )
    return with_running_aggregates(
        quality_df,
        ["product_code"],
        ["shift_start_time", "quality_log_id"],
        {
            "running_good": running_sum("good_pieces"),
            "running_scrap": running_sum("scrap_pieces"),
        },
        slices=slices_needed(tables[QUALITY_LOG], ["product_code"]),
    ).selectExpr(
        "quality_log_id",
        "product_code",
        "running_good",
        "running_scrap",
        "try_divide(running_good, running_good + running_scrap) AS running_yield",
    )
