"""Conversion of scaled integers to decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_units(count: str, unit: str, sql_type: str) -> Column:
    """Return ``count`` times ``unit`` (e.g. ``"0.01"``) as a decimal, rounding half away from zero.

    The unit may have up to six decimal places, and the result must be below 10^12. Spark multiplies
    decimals as objects, but casts an interval using long arithmetic, which is much cheaper.
    """
    return F.expr(f"CAST(INTERVAL '{unit}' SECOND * ({count}) AS {sql_type})")
