"""Date and duration expressions.

Durations are represented as integer microseconds between instants, so they are exact and do not
depend on the session time zone or on daylight saving transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorgauge.functions.decimals import from_units

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def exact_seconds(micros: str) -> Column:
    """Convert microseconds to seconds, keeping all six decimal places."""
    return F.expr(f"CAST(({micros}) * 0.000001 AS DECIMAL(20, 6))")


def rounded_seconds(micros: str) -> Column:
    """Convert microseconds to seconds with two decimal places, rounding half away from zero."""
    return from_units(micros, "0.000001", "DECIMAL(16, 2)")


def centiminutes(micros: str) -> Column:
    """Convert non-negative microseconds to integer hundredths of a minute, rounding half up."""
    centiminute_us = MINUTE // 100
    return F.expr(f"({micros} + {centiminute_us // 2}) DIV {centiminute_us}")


def date_key(date_col: str) -> Column:
    """Convert a date column to a yyyymmdd integer key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def date_key_of(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def month_key(date_col: str) -> Column:
    """Convert a date column to a yyyymm integer key."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def key_to_date(key: str = "date_key") -> Column:
    """Convert a yyyymmdd date key to a date."""
    return F.expr(f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)")


def key_to_month(key: str = "date_key") -> Column:
    """Convert a yyyymmdd date key to a yyyymm month key."""
    return F.expr(f"CAST({key} DIV 100 AS INT)")


def month_label(key: str = "month_key") -> Column:
    """Format a yyyymm month key as a label such as ``02-2026``."""
    return F.expr(f"format_string('%02d-%04d', {key} % 100, {key} DIV 100)")


def utc_time_on(date_col: str, hours: str) -> Column:
    """Return the timestamp ``hours`` after midnight UTC on a date; 30 is 06:00 on the next day."""
    return F.expr(
        f"timestamp_seconds((unix_date({date_col}) * 24L + ({hours})) * 3600)"
    )
