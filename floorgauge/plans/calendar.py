"""The date dimension, and the shifts and breaks derived from the shift schedule."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.times import date_key, utc_time_on
from floorgauge.sources.model import (
    DIM_DATE,
    DIM_MACHINE,
    DOWNTIME_EVENTS,
    SHIFT_HOURS,
    SHIFT_LOG,
    SHIFT_START_HOURS,
)
from floorgauge.sources.tables import Source, Tables, open_tables
from floorgauge.sources.warehouse import Transaction, Warehouse

# An inclusive (start, end) date range.
Period = tuple[date, date]


def logged_period(tables: Tables) -> DataFrame:
    """Return one row with the shift log's ``first_day`` and ``last_day``, or nulls if none."""
    return tables[SHIFT_LOG].selectExpr(
        "min(shift_date) AS first_day", "max(shift_date) AS last_day"
    )


def fixed_period(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return a date range in the ``logged_period`` schema, to prepopulate the date dimension."""
    if last_day < first_day:
        raise ValueError(
            f"a period cannot end on {last_day}, before it begins on {first_day}"
        )
    return spark.range(1).select(
        F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day")
    )


def resolve_period(
    spark: SparkSession, tables: Tables, period: Period | None
) -> DataFrame:
    """Return ``period`` if given, else the logged date range, which a mistyped date can widen."""
    return logged_period(tables) if period is None else fixed_period(spark, *period)


def calendar_days(period: DataFrame) -> DataFrame:
    """Generate the date dimension rows for a period. Weeks and weekdays follow ISO 8601."""
    return (
        period.selectExpr("explode(sequence(first_day, last_day)) AS full_date")
        .withColumn("date_key", date_key("full_date"))
        .selectExpr(
            "date_key",
            "full_date",
            "year(full_date) AS year",
            "quarter(full_date) AS quarter",
            "concat('Q', quarter(full_date)) AS quarter_name",
            "month(full_date) AS month",
            "date_format(full_date, 'MMMM') AS month_name",
            "date_format(full_date, 'MM-yyyy') AS month_year",
            "weekofyear(full_date) AS week_of_year",
            "day(full_date) AS day_of_month",
            "weekday(full_date) + 1 AS day_of_week",
            "date_format(full_date, 'EEEE') AS day_name",
            "weekday(full_date) >= 5 AS is_weekend",
            "false AS is_holiday",
        )
    )


def extend_calendar(draft: Transaction, period: DataFrame) -> None:
    """Append missing dates to the date dimension, preserving manually set holiday flags."""
    draft.append_new(DIM_DATE, calendar_days(period))


def dim_date_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Extend the date dimension to cover ``period``, or every logged shift, and return it."""
    warehouse = Warehouse(spark, target)
    with warehouse.update() as draft:
        extend_calendar(
            draft, resolve_period(spark, open_tables(spark, source), period)
        )
    return warehouse.snapshot().read(DIM_DATE)


def shift_calendar(
    spark: SparkSession,
    source: Source,
    start_hours: Mapping[str, int] = SHIFT_START_HOURS,
    shift_hours: int = SHIFT_HOURS,
    period: Period | None = None,
) -> DataFrame:
    """Return every possible shift per machine in ``period``, which defaults to the logged range.

    ``logged_shifts`` is 0 for a shift missing from the log and above 1 for duplicate entries.
    """
    tables = open_tables(spark, source)
    join_keys = ["shift_date", "machine_code", "shift_type"]
    bounds = resolve_period(spark, tables, period).first()
    days = F.sequence(*(F.lit(day).cast("date") for day in bounds))
    schedule = F.create_map(
        *(F.lit(value) for shift in start_hours.items() for value in shift)
    )
    # Each machine explodes into hundreds of rows, so repartition first even if the input is small.
    expected_df = (
        tables[DIM_MACHINE]
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "machine_code"
        )
        .select("machine_code", F.explode(days).alias("shift_date"))
        .select("*", F.explode(schedule).alias("shift_type", "start_hour"))
    )
    return expected_df.join(
        tables[SHIFT_LOG].groupBy(*join_keys).count(), join_keys, "left"
    ).select(
        *join_keys,
        utc_time_on("shift_date", "start_hour").alias("shift_start_time"),
        utc_time_on("shift_date", f"start_hour + {shift_hours}").alias(
            "shift_end_time"
        ),
        F.zeroifnull("count").alias("logged_shifts"),
    )


def planned_breaks(
    spark: SparkSession,
    source: Source,
    offset: timedelta = timedelta(hours=4),
    length: timedelta = timedelta(minutes=30),
    reason_code: str = "MEAL_PAUSE",
) -> DataFrame:
    """Return each shift's scheduled break as a planned stop, flagged if one is already logged."""
    tables = open_tables(spark, source)
    logged_breaks_df = (
        tables[DOWNTIME_EVENTS]
        .filter(F.col("downtime_reason_code") == reason_code)
        .selectExpr("shift_log_id", "true AS logged")
        .distinct()
    )

    def add_to_shift_start(delta: timedelta) -> Column:
        return F.timestamp_micros(
            F.unix_micros("shift_start_time") + delta // timedelta.resolution
        )

    return (
        tables[SHIFT_LOG]
        .join(logged_breaks_df, "shift_log_id", "left")
        .select(
            "shift_log_id",
            add_to_shift_start(offset).alias("start_time"),
            add_to_shift_start(offset + length).alias("end_time"),
            F.lit(True).alias("is_planned"),
            F.lit(reason_code).alias("downtime_reason_code"),
            F.isnotnull("logged").alias("already_logged"),
        )
    )
