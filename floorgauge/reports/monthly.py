"""Totals of all three fact tables per machine and month, for reports that compare them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgauge.functions.ratios import RATIOS
from floorgauge.functions.times import centiminutes, exact_seconds, key_to_month
from floorgauge.operators.combine import union_by_name
from floorgauge.plans.facts import (
    keyed_shifts,
    product_lookup,
    open_star,
    with_measures,
)
from floorgauge.plans.summaries import (
    classify_stops,
    union_piece_entries,
    piece_sum_exprs,
    compute_shift_durations,
    aggregate_stops_by_shift,
)
from floorgauge.reports.means import oee_total_exprs
from floorgauge.sources.model import (
    DIM_SCRAP_REASON,
    FACT_DOWNTIME,
    FACT_OEE,
    FACT_SCRAP,
    FACTS,
)
from floorgauge.sources.tables import Tables

_LOGGED_COLUMNS = ["machine_key", "month_key", "logged_scrap", "logged_stop_sec"]


def aggregate_monthly_totals(
    spark: SparkSession, tables: Tables, logged: bool = False
) -> DataFrame:
    """Return partial sums per ``machine_key`` and ``month_key``; a sum over no rows is null.

    The OEE fact provides the ``oee_total_exprs`` columns, ``oee_scrap`` and ``oee_stop_sec``. The
    event facts provide ``event_scrap`` and ``event_centiminutes``. If ``logged`` is set, the result
    also includes ``logged_scrap`` and ``logged_stop_sec``, computed directly from the logs. Only
    unplanned stops are counted.
    """
    if not any(fact in tables for fact in FACTS):
        return _aggregate_from_logs(tables)
    star = open_star(spark, tables)
    group_cols = ["machine_key", key_to_month().alias("month_key")]
    oee_sum_exprs = (
        "sum(scrap_pieces) AS oee_scrap",
        "sum(unplanned_downtime_sec) AS oee_stop_sec",
    )
    stops_df = star[FACT_DOWNTIME].filter("NOT is_planned")
    fact_totals = [
        star[FACT_OEE]
        .groupBy(*group_cols)
        .agg(*oee_total_exprs(), *map(F.expr, oee_sum_exprs)),
        stops_df.groupBy(*group_cols).agg(
            F.sum("centiminutes").alias("event_centiminutes")
        ),
        star[FACT_SCRAP]
        .groupBy(*group_cols)
        .agg(F.sum("scrap_pieces").alias("event_scrap")),
    ]
    return union_by_name(
        [*fact_totals, _aggregate_from_logs(tables).select(_LOGGED_COLUMNS)]
        if logged
        else fact_totals
    )


def _aggregate_from_logs(tables: Tables) -> DataFrame:
    """Compute monthly totals without deriving facts: scan each log once and aggregate by shift."""
    stops_df = classify_stops(tables).withColumn(
        "centiminutes", centiminutes("stop_us")
    )
    is_stop_event = "NOT is_planned AND stop_us > 0 AND category IS NOT NULL"
    stop_totals_df = aggregate_stops_by_shift(
        stops_df,
        events=f"IF({is_stop_event}, 1, 0)",
        centiminutes=f"IF({is_stop_event}, centiminutes, 0)",
    )
    shifts_df = compute_shift_durations(tables, stop_totals_df, keyed_shifts(tables))

    defects_df = tables[DIM_SCRAP_REASON].selectExpr(
        "scrap_reason_code", "true AS known_defect"
    )
    is_scrap_event = "known_defect AND product_key IS NOT NULL AND scrap_pieces > 0"
    # Unknown products share the null key, so rows per shift are bounded by the product dimension.
    piece_totals_df = (
        union_piece_entries(tables)
        .join(product_lookup(tables), "product_code", "left")
        .join(defects_df, "scrap_reason_code", "left")
        .groupBy("shift_log_id", "product_key", "standard_cycle")
        .agg(
            *piece_sum_exprs(),
            F.expr(f"sum(IF({is_scrap_event}, scrap_pieces, NULL)) AS event_scrap"),
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("shift_log_id").orderBy("shift_log_id")
    )
    measures_df = with_measures(
        shifts_df.join(piece_totals_df, "shift_log_id", "left").withColumn(
            "place", row_num
        )
    )
    is_oee_row = "product_key IS NOT NULL AND runs > 0"
    sum_specs = {
        "fact_rows": (is_oee_row, "1"),
        **{f"{ratio}_sum": (is_oee_row, f"{ratio}_bp") for ratio in RATIOS},
        "oee_scrap": (is_oee_row, "scrap_pieces"),
        "oee_stop_sec": (is_oee_row, "unplanned_downtime_sec"),
        "event_centiminutes": ("place = 1 AND events > 0", "centiminutes"),
        "event_scrap": ("true", "event_scrap"),
        "logged_scrap": ("true", "scrap_pieces"),
        "logged_stop_sec": ("place = 1", "stop_sec"),
    }
    return (
        measures_df.withColumn("stop_sec", exact_seconds("unplanned_us"))
        .groupBy("machine_key", key_to_month().alias("month_key"))
        .agg(
            *(
                F.expr(f"sum(IF({condition}, {value}, NULL)) AS {name}")
                for name, (condition, value) in sum_specs.items()
            )
        )
    )
