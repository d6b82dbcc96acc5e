"""Machine downtime reports based on the start and end times of individual stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import HOUR, MINUTE, WEEK, exact_seconds, month_key
from floorgauge.operators.intervals import (
    max_covering_value,
    group_overlaps,
    find_concurrent_periods,
    trim_overlaps,
)
from floorgauge.operators.ordered import (
    with_running_aggregates,
    max_before,
    slices_needed,
)
from floorgauge.operators.sizing import join_parents, estimate_task_count
from floorgauge.plans.lookups import (
    with_dimension_key,
    with_known_machine,
    with_machine_code,
)
from floorgauge.plans.summaries import (
    classify_stops,
    compute_shift_durations,
    get_stop_intervals,
    aggregate_stops_by_shift,
)
from floorgauge.sources.model import (
    DIM_MACHINE,
    DOWNTIME_EVENTS,
    PRODUCTION_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.tables import Source, Tables, open_tables

_LINE_KEY = ["plant_name", "workshop_name", "line_name"]
_HOURS_PER_WEEK = WEEK // HOUR
# The Unix epoch falls on a Thursday, this many hours into the week.
_EPOCH_HOUR_OF_WEEK = 3 * 24


def _get_unplanned_stops(tables: Tables) -> DataFrame:
    return get_stop_intervals(tables).filter("NOT is_planned")


def net_downtime(spark: SparkSession, source: Source) -> DataFrame:
    """Return net downtime per shift, clipping stops to the shift and counting overlaps once.

    Time covered by both a planned and an unplanned stop counts as planned. ``overcount_sec`` is
    the amount by which the sum of raw stop durations exceeds net downtime.
    """
    tables = open_tables(spark, source)
    clipped = (
        get_stop_intervals(tables)
        .join(tables[SHIFT_LOG], "shift_log_id")
        .selectExpr(
            "shift_log_id",
            "downtime_event_id",
            "is_planned",
            "stop_us",
            "greatest(start, unix_micros(shift_start_time)) AS start",
            "least(end, unix_micros(shift_end_time)) AS end",
        )
    )
    max_end_aggs = {
        "reach": max_before("end"),
        "planned_reach": max_before(F.expr("IF(is_planned, end, NULL)")),
    }
    with_max_ends = with_running_aggregates(
        clipped,
        ["shift_log_id"],
        ["start", "downtime_event_id"],
        max_end_aggs,
        slices=slices_needed(tables[DOWNTIME_EVENTS], ["shift_log_id"]),
    )
    # In start order, each stop adds only the time after the max end of earlier stops (``reach``).
    totals = aggregate_stops_by_shift(
        with_max_ends,
        still_us="greatest(0, end - greatest(start, reach))",
        still_planned_us="IF(is_planned, greatest(0, end - greatest(start, planned_reach)), 0)",
    )
    return compute_shift_durations(tables, totals).select(
        "shift_log_id",
        exact_seconds("still_planned_us").alias("net_planned_sec"),
        exact_seconds("still_us - still_planned_us").alias("net_unplanned_sec"),
        exact_seconds("shift_us - still_us").alias("running_sec"),
        exact_seconds("planned_us + unplanned_us - still_us").alias("overcount_sec"),
    )


def outage_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each machine's overlapping or adjacent unplanned stops into outages, across shifts."""
    tables = open_tables(spark, source)
    # Put the numeric key first so sorting compares numbers, not codes with a common prefix.
    machine_columns = ["machine_key", "machine_code"]
    stops = with_known_machine(_get_unplanned_stops(tables), tables).select(
        *machine_columns,
        "start",
        "end",
        "downtime_event_id",
        "shift_log_id",
        "downtime_reason_code",
    )
    return (
        group_overlaps(stops, machine_columns, "downtime_event_id")
        .groupBy(
            *machine_columns, F.timestamp_micros("chain_start").alias("episode_start")
        )
        .agg(
            F.expr("timestamp_micros(max(end)) AS episode_end"),
            F.expr("count(*) AS stops"),
            F.expr("count(DISTINCT shift_log_id) AS shifts"),
            F.expr(
                "max(IF(opens_chain, downtime_reason_code, NULL)) AS first_reason_code"
            ),
        )
        .drop("machine_key")
    )


def line_concurrent_stops(
    spark: SparkSession, source: Source, min_machines: int = 2
) -> DataFrame:
    """Find periods when several machines on a line were down at once, suggesting a common cause."""
    tables = open_tables(spark, source)
    shifts = tables[SHIFT_LOG].select("shift_log_id", "machine_code")
    matched_shifts = with_dimension_key(shifts, tables, DIM_MACHINE, *_LINE_KEY)
    stops = join_parents(
        _get_unplanned_stops(tables),
        matched_shifts,
        "shift_log_id",
        estimate_task_count(shifts),
    )
    stops = stops.select(*_LINE_KEY, "machine_key", "start", "end", "downtime_event_id")
    num_slices = slices_needed(stops, _LINE_KEY)
    if num_slices == 1:
        # Every step's grouping keys include the line key, so they can all reuse one shuffle.
        stops = stops.repartition(
            estimate_task_count(tables[DOWNTIME_EVENTS]), *_LINE_KEY
        )
    trimmed = trim_overlaps(
        stops, ["machine_key", *_LINE_KEY], "downtime_event_id", num_slices
    )
    return find_concurrent_periods(
        trimmed, _LINE_KEY, min_machines, num_slices
    ).selectExpr(
        *_LINE_KEY,
        "timestamp_micros(start) AS period_start",
        "timestamp_micros(end) AS period_end",
        "peak AS peak_machines",
    )


def mtbf_mttr(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean time between failures and mean time to repair per machine and month."""
    tables = open_tables(spark, source)
    totals = aggregate_stops_by_shift(
        classify_stops(tables),
        failures="IF(is_failure, 1, 0)",
        repair_us="IF(is_failure, stop_us, 0)",
    )
    operating_us = "greatest(0, shift_us - planned_us - unplanned_us)"
    monthly = (
        compute_shift_durations(tables, totals)
        .groupBy("machine_code", month_key("shift_date").alias("month_key"))
        .agg(
            F.expr("sum(failures) AS failures"),
            F.expr(f"sum({operating_us} / {HOUR}) AS operating_hours"),
            F.expr(f"sum(repair_us / {MINUTE}) AS repair_minutes"),
        )
    )
    return with_dimension_key(monthly, tables, DIM_MACHINE).selectExpr(
        "machine_code",
        "month_key",
        "failures",
        "operating_hours",
        "try_divide(operating_hours, failures) AS mtbf_hours",
        "try_divide(repair_minutes, failures) AS mttr_minutes",
    )


def hourly_downtime_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plant's unplanned downtime by UTC hour of the week.

    Each stop is exploded into one row per hour of the week it overlaps, so it produces at most
    168 rows regardless of its duration.
    """
    tables = open_tables(spark, source)

    def to_epoch_hour(timestamp_us: str) -> str:
        return f"({timestamp_us} - pmod({timestamp_us}, {HOUR})) DIV {HOUR}"

    def bucket_time_expr(until: str) -> Column:
        """Return the microseconds in this hour-of-week bucket between ``hour`` and ``until``."""
        week_offset = f"pmod({until} - hour * {HOUR}, {WEEK})"
        whole_weeks = f"({until} - hour * {HOUR} - {week_offset}) DIV {WEEK}"
        return F.expr(f"{whole_weeks} * {HOUR} + least({week_offset}, {HOUR})")

    first = to_epoch_hour("start")
    last = to_epoch_hour("end - 1")
    hours = F.expr(
        f"explode(sequence({first}, least({last}, {first} + {_HOURS_PER_WEEK - 1})))"
    )
    hour_of_week = F.expr(
        f"pmod(hour + {_EPOCH_HOUR_OF_WEEK}, {_HOURS_PER_WEEK}) AS hour_of_week"
    )
    by_machine = (
        with_machine_code(_get_unplanned_stops(tables), tables)
        .withColumn("hour", hours)
        .groupBy("machine_code", hour_of_week)
        .agg(
            F.sum(bucket_time_expr("end") - bucket_time_expr("start")).alias("stop_us")
        )
    )
    return (
        with_dimension_key(by_machine, tables, DIM_MACHINE, "plant_name")
        .groupBy(
            "plant_name",
            F.expr("CAST(hour_of_week DIV 24 + 1 AS INT) AS day_of_week"),
            F.expr("CAST(hour_of_week % 24 AS INT) AS hour_of_day"),
        )
        .agg(_total_stop_seconds_expr(), F.count("*").alias("machines"))
    )


def downtime_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate unplanned stops by reason and the product running at their start (null if none).

    If a shift's runs overlap, the stop is attributed to the run that started last, with ties
    broken by lowest id.
    """
    tables = open_tables(spark, source)
    stops = _get_unplanned_stops(tables).selectExpr(
        "shift_log_id", "start AS point", "downtime_reason_code", "stop_us"
    )
    runs = tables[PRODUCTION_LOG].selectExpr(
        "shift_log_id",
        "unix_micros(start_time) AS start",
        "unix_micros(end_time) AS end",
        "struct(start_time, ~production_log_id AS lowest_id_first, product_code) AS cover",
    )
    return (
        max_covering_value(stops, runs, "shift_log_id")
        .groupBy(
            F.col("cover.product_code").alias("product_code"), "downtime_reason_code"
        )
        .agg(F.count("*").alias("stops"), _total_stop_seconds_expr())
    )


def _total_stop_seconds_expr() -> Column:
    # Sum as a decimal because fleet-wide microsecond totals can overflow a long.
    return exact_seconds("sum(CAST(stop_us AS DECIMAL(19, 0)))").alias("stop_sec")
