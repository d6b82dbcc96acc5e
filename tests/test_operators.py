"""Test generic operators against brute force, with and without splitting groups into slices."""

import random
from collections import Counter, defaultdict
from itertools import groupby
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorgauge.operators.combine import run_concurrently
from floorgauge.operators.duplicates import find_duplicate_rows, find_duplicate_ids
from floorgauge.operators.intervals import (
    max_covering_value,
    group_overlaps,
    find_concurrent_periods,
    trim_overlaps,
)
from floorgauge.operators.ordered import (
    with_running_aggregates,
    max_before,
    running_max,
    running_sum,
)
from floorgauge.operators.ranking import exact_median, number_rows, rank_all
from floorgauge.operators.regression import ridge

GROUPS = ["hot"] * 6 + ["b", "c", None]


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def intervals():
    rng = random.Random(3)
    starts = [rng.randint(-300, 300) for _ in range(200)]
    return [
        (rng.choice(GROUPS), i, s, s + rng.choice([1, 2, 3, 9]))
        for i, s in enumerate(starts)
    ]


def create_intervals_df(session, intervals):
    return session.createDataFrame(
        intervals, "key string, id long, start long, end long"
    )


def test_running_aggregates_with_nulls_and_dependent_steps(session):
    rng = random.Random(1)
    rows = [
        (rng.choice(GROUPS), i, rng.choice([None, None, -5, 1, 4])) for i in range(300)
    ]
    actual = with_running_aggregates(
        session.createDataFrame(
            rng.sample(rows, len(rows)), "key string, id long, value long"
        ),
        ["key"],
        ["id"],
        {"total": running_sum("value"), "earlier": max_before("value")},
        {"record": running_max("total")},
    )

    expected = []
    values = defaultdict(list)
    totals = defaultdict(list)
    for key, row_id, value in rows:
        previous_max = max(values[key], default=None)
        if value is not None:
            values[key].append(value)
            totals[key].append(sum(values[key]))
        total = totals[key][-1] if totals[key] else None
        expected.append(
            (key, row_id, value, total, previous_max, max(totals[key], default=None))
        )
    assert [tuple(row) for row in actual.orderBy("id").collect()] == expected


def test_skewed_key_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(450_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 1000) AS key")
    numbered = with_running_aggregates(
        df, ["key"], ["id"], {"position": running_sum(F.lit(1))}
    )
    by_task = (
        numbered.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
    )
    tasks = by_task.agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    ).collect()
    group_size = sum(task.size for task in tasks)
    assert max(task.last for task in tasks) == group_size
    assert max(task.size for task in tasks) < group_size / 2


def test_group_overlaps(session, intervals):
    def find_group_start(key, start):
        overlapping_starts = [
            s for k, _, s, e in intervals if k == key and s < start <= e
        ]
        return (
            find_group_start(key, min(overlapping_starts))
            if overlapping_starts
            else start
        )

    rows = group_overlaps(
        create_intervals_df(session, intervals), ["key"], "id"
    ).collect()
    assert len(rows) == len(intervals)
    for row in rows:
        assert row.chain_start == find_group_start(row.key, row.start)
        first_id = min(
            i for k, i, s, _ in intervals if k == row.key and s == row.chain_start
        )
        assert row.opens_chain == (row.id == first_id)


def test_trim_overlaps(session, intervals):
    trimmed = trim_overlaps(
        create_intervals_df(session, intervals), ["key"], "id"
    ).collect()
    covered = {
        (key, point) for key, _, start, end in intervals for point in range(start, end)
    }
    assert Counter(
        (r.key, p) for r in trimmed for p in range(r.start, r.end)
    ) == Counter(covered)


def test_find_concurrent_periods(session, intervals):
    expected = set()
    for key in set(GROUPS):
        depth = Counter(
            p for k, _, start, end in intervals if k == key for p in range(start, end)
        )
        for is_concurrent, period in groupby(
            range(-400, 400), lambda point: depth[point] >= 2
        ):
            points = list(period)
            if is_concurrent:
                expected.add(
                    (key, points[0], points[-1] + 1, max(depth[p] for p in points))
                )
    actual = find_concurrent_periods(
        create_intervals_df(session, intervals), ["key"], 2
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("list_size", [0, 20, 1000])
def test_max_covering_value(spark, list_size):
    rng = random.Random(5)
    spans = []
    for value in rng.sample(range(1000), 100):
        start = rng.randint(-200, 200)
        spans.append(
            (
                rng.choice("aaaab"),
                start,
                start + rng.choice([0, 1, 2, 7, 16, 33]),
                value,
            )
        )
    spans.append(("a", 150, 2**45, -1))
    points = [
        (key, point)
        for key in "abc"
        for point in [*range(-210, 250), 0, 2**45 - 1, 2**45]
    ]
    actual = max_covering_value(
        spark.createDataFrame(points, "key string, point long"),
        spark.createDataFrame(spans, "key string, start long, end long, cover long"),
        "key",
        list_size,
    )
    expected = [
        (
            key,
            point,
            max(
                (v for k, s, e, v in spans if k == key and s <= point < e), default=None
            ),
        )
        for key, point in points
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_find_duplicate_ids_at_block_boundaries_and_int64_limits(spark):
    duplicates = [-(2**63), -65, -64, -1, 0, 63, 64, 64, 2**63 - 1]
    ids = [*range(-200, 200), -(2**63), 2**63 - 1, 2**63 - 2, *duplicates]
    actual = find_duplicate_ids(
        spark.createDataFrame([(i,) for i in ids], "id long"), "id"
    )
    assert dict(actual.collect()) == {
        i: count for i, count in Counter(ids).items() if count > 1
    }


def test_find_duplicate_rows_handles_hash_collisions(spark):
    # The hash skips nulls, so rows 1 and 2 collide.
    rows = [
        (1, "x", None),
        (2, None, "x"),
        (3, "x", None),
        (5, None, None),
        (4, None, None),
    ]
    actual = find_duplicate_rows(
        spark.createDataFrame(rows, "id long, a string, b string"), "id"
    )
    assert dict(actual.select("id", "first_id").collect()) == {3: 1, 5: 4}


def test_exact_median(session):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(0, 40) for _ in range(size)]
        for size in (1, 2, 5, 6, 201, 400)
    }
    values = [(key, value) for key, group in groups.items() for value in group]
    actual = exact_median(
        session.createDataFrame(values, "key int, value long"), ["key"], "value"
    )
    assert dict(actual.collect()) == {
        key: median(group) for key, group in groups.items()
    }


def test_row_numbers_have_no_gaps_across_uneven_partitions(spark):
    df = spark.range(1000, numPartitions=10).filter(
        "id % 7 = 0 AND id NOT BETWEEN 0 AND 450"
    )
    numbered, row_count = number_rows(df, "number", after=2**40)
    assert row_count == df.count()
    numbers = [row.number for row in numbered.orderBy("id").collect()]
    assert numbers == list(range(2**40 + 1, 2**40 + row_count + 1))


def test_rank_all_over_several_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "id * 37 % 11 AS score")
    ranked = rank_all(df, [F.desc("score"), "id"], "place").orderBy("place").collect()
    assert [row.id for row in ranked] == sorted(
        range(500), key=lambda i: (-(i * 37 % 11), i)
    )
    assert [row.place for row in ranked] == list(range(1, 501))


def test_ridge_recovers_linear_weights(spark):
    df = spark.range(2000).selectExpr(
        "sin(id) AS a", "cos(3 * id) AS b", "0D AS unused"
    )
    weights = ridge(df, ["a", "b", "unused"], "(2 * a - b)", penalty=1e-6)
    np.testing.assert_allclose(weights, [2, -1, 0], atol=1e-6)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
