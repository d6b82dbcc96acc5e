"""Availability, performance, quality and OEE, in integer basis points (ten-thousandths).

Durations (in microseconds) and piece counts are integers, so every ratio is a quotient of integers
and can be rounded exactly. Integer sums are also exact in any order, and much faster than decimals.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorgauge.functions.decimals import from_units
from floorgauge.functions.times import SECOND

FACTORS = ("availability", "performance", "quality")
RATIOS = (*FACTORS, "oee")

# A ratio of 1 in basis points.
BASIS_POINT_SCALE = 10_000


def basis_points(numerators: Sequence[str], denominators: Sequence[str]) -> Column:
    """Return ``product(numerators) / product(denominators)`` in basis points, rounding half up.

    The quotient must be between 0 and 1, and is 0 if any numerator is 0. Doubles can round ties
    incorrectly and decimal division loses precision, so this uses integer division: on longs when
    the values fit, otherwise on decimals.
    """

    def product_sql(terms: Sequence[str], sql_type: str) -> str:
        return " * ".join(f"CAST({term} AS {sql_type})" for term in terms)

    def half_bps_sql(sql_type: str) -> str:
        return f"({2 * BASIS_POINT_SCALE} * {product_sql(numerators, sql_type)}) DIV ({product_sql(denominators, sql_type)})"

    half_bps = f"""
        CASE WHEN {" OR ".join(f"{term} = 0" for term in numerators)} THEN 0
             WHEN {product_sql(denominators, "DOUBLE")} < 4E14 THEN {half_bps_sql("BIGINT")}
             ELSE {half_bps_sql("DECIMAL(20, 0)")} END"""
    return F.expr(f"shiftright({half_bps} + 1, 1)")


def as_fraction(bps: str) -> Column:
    """Convert basis points to a fraction with four decimal places."""
    return from_units(bps, "0.0001", "DECIMAL(6, 4)")


def mean_fraction(total_bps: str, row_count: str) -> Column:
    """Return the mean ratio from a basis point total and a row count, or null if the count is 0.

    This is a single division of two integers, so equal means give equal doubles and rank as ties.
    """
    return F.expr(f"try_divide({total_bps}, {row_count} * {BASIS_POINT_SCALE})")


def net_time(pieces: str, cycle_sec: str, operating_us: str) -> Column:
    """Return pieces times the standard cycle time in microseconds, capped at the operating time."""
    cycle_us = f"CAST(rint(double({cycle_sec}) * {SECOND}) AS BIGINT)"
    # ``try_multiply`` returns null on long overflow, and ``least`` ignores nulls.
    return F.expr(f"least({operating_us}, try_multiply({pieces}, {cycle_us}))")


def availability(operating_us: str, planned_us: str) -> Column:
    """Return the ratio of operating time to planned production time."""
    return basis_points([operating_us], [planned_us])


def performance(net_us: str, operating_us: str) -> Column:
    """Return the ratio of net time (output at the standard cycle time) to operating time."""
    return basis_points([net_us], [operating_us])


def quality(good: str, scrap: str) -> Column:
    """Return the ratio of good pieces to inspected pieces, or 0 if none were inspected."""
    return basis_points([good], [f"{good} + {scrap}"])


def oee(net_us: str, planned_us: str, good: str, scrap: str) -> Column:
    """Return OEE as the product of the three unrounded factors; operating time cancels out."""
    return basis_points([net_us, good], [planned_us, f"{good} + {scrap}"])
