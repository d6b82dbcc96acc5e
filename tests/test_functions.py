"""Tests for exact rounding, using Python's fractions as the reference."""

import random
from fractions import Fraction
from math import floor

from floorgauge.functions.ratios import basis_points
from floorgauge.functions.times import rounded_seconds


def test_ratios_match_exact_fractions_at_any_magnitude(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(3000):
        duration, pieces = (
            rng.randrange(1, 10 ** rng.randint(1, 13)) for _ in range(2)
        )
        tie = 2 * rng.randrange(10_000) + 1
        cases.append(
            (rng.randint(0, duration), rng.randint(0, pieces), duration, pieces)
        )
        cases.append(
            (tie * duration + rng.choice([-1, 0, 1]), pieces, 20_000 * duration, pieces)
        )
    df = spark.createDataFrame(cases, "a long, b long, c long, d long")
    for a, b, c, d, actual_bps in df.select(
        "*", basis_points(["a", "b"], ["c", "d"])
    ).collect():
        assert actual_bps == floor(Fraction(10_000 * a * b, c * d) + Fraction(1, 2))


def test_rounded_seconds_rounds_half_away_from_zero(spark):
    expected = {-15_000: -2, -5_000: -1, -4_999: 0, 0: 0, 4_999: 0, 5_000: 1, 25_000: 3}
    df = spark.createDataFrame([(micros,) for micros in expected], "micros long")
    assert (
        dict(df.select("micros", rounded_seconds("micros") * 100).collect()) == expected
    )
