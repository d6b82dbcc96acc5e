"""Interval operations without self-joins.

An interval is a row with long columns ``start`` and ``end``, representing the half-open range
``[start, end)``. ``id_column`` names a column that uniquely identifies each row, and ``slices``
is passed through to ``with_running_aggregates``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.operators.ordered import (
    with_running_aggregates,
    max_before,
    running_max,
    running_sum,
)
from floorgauge.sources.scratch import materialize


def group_overlaps(
    intervals: DataFrame, by: Sequence[str], id_column: str, slices: int | None = None
) -> DataFrame:
    """Add ``chain_start``, the start of each row's chain of overlapping or adjacent intervals.

    ``opens_chain`` flags the first row of each chain, with ties broken by the lowest ``id_column``.
    """
    is_chain_start = F.expr("_reach IS NULL OR start > _reach")
    chained = with_running_aggregates(
        intervals,
        by,
        ["start", id_column],
        {"_reach": max_before("end")},
        {"chain_start": running_max(F.when(is_chain_start, F.col("start")))},
        slices=slices,
    )
    return chained.withColumn("opens_chain", is_chain_start).drop("_reach")


def trim_overlaps(
    intervals: DataFrame, by: Sequence[str], id_column: str, slices: int | None = None
) -> DataFrame:
    """Trim or drop intervals to remove overlaps within each group while preserving coverage."""
    return (
        with_running_aggregates(
            intervals,
            by,
            ["start", id_column],
            {"_reach": max_before("end")},
            slices=slices,
        )
        .withColumn("start", F.greatest("start", "_reach"))
        .filter("end > start")
        .drop("_reach")
    )


def find_concurrent_periods(
    intervals: DataFrame,
    by: Sequence[str],
    min_concurrent: int,
    slices: int | None = None,
) -> DataFrame:
    """Return maximal periods where at least ``min_concurrent`` intervals overlap, with their ``peak``."""
    changes = (
        intervals.selectExpr(*by, "stack(2, start, 1, end, -1) AS (instant, change)")
        .groupBy(*by, "instant")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    period_start = F.expr(
        f"IF(depth >= {min_concurrent} AND depth - change < {min_concurrent}, instant, NULL)"
    )
    concurrency = with_running_aggregates(
        changes,
        by,
        ["instant"],
        {"depth": running_sum("change")},
        {"start": running_max(period_start)},
        slices=slices,
    )
    return (
        concurrency.filter(f"greatest(depth, depth - change) >= {min_concurrent}")
        .groupBy(*by, "start")
        .agg(F.max("instant").alias("end"), F.max("depth").cast("int").alias("peak"))
    )


def max_covering_value(
    points: DataFrame, intervals: DataFrame, by: str, max_list_size: int = 64
) -> DataFrame:
    """Add the maximum ``cover`` among the group's intervals that contain each ``point``.

    The value is null if no interval matches. Groups with up to ``max_list_size`` intervals are
    scanned as arrays. Larger groups are joined on aligned blocks, which avoids
    O(points * intervals) work.
    """
    intervals = intervals.filter("end > start")
    # Wrap the join key in a struct so Spark can split skewed partitions regardless of the next step.
    group_key = F.struct(by)
    group_sizes = intervals.groupBy(by).count()
    large_groups = materialize(
        group_sizes.filter(f"count > {max_list_size}").select(group_key.alias("_group"))
    )
    if large_groups.isEmpty():
        return _max_cover_from_lists(points, intervals, by)

    def filter_inputs(join_type: str) -> list[DataFrame]:
        return [
            df.join(large_groups, group_key == F.col("_group"), join_type)
            for df in (points, intervals)
        ]

    return _max_cover_from_lists(*filter_inputs("left_anti"), by).unionByName(
        _max_cover_from_blocks(*filter_inputs("left_semi"), by)
    )


def _max_cover_from_lists(
    points: DataFrame, intervals: DataFrame, by: str
) -> DataFrame:
    # Spark can split a skewed group of points only if the other side of the join is materialized.
    interval_lists = materialize(
        intervals.groupBy(by).agg(
            F.expr("collect_list(struct(start, end, cover)) AS _list")
        )
    )
    max_cover = "array_max(filter(_list, item -> item.start <= point AND point < item.end).cover)"
    return (
        points.join(interval_lists, by, "left")
        .withColumn("cover", F.expr(max_cover))
        .drop("_list")
    )


def _max_cover_from_blocks(
    points: DataFrame, intervals: DataFrame, by: str
) -> DataFrame:
    """Find each point's maximum ``cover`` with an equi-join on dyadic blocks.

    Block ``b`` at level ``k`` contains the points ``p`` with ``p >> k = b``. An interval decomposes
    into at most two blocks per level, and a point belongs to one block per level.
    """
    blocks = materialize(
        intervals.withColumn(
            "_level", F.expr("explode(sequence(0, int(log2(end - start)) + 1))")
        )
        .selectExpr(
            by,
            "cover",
            "_level",
            "shiftright(start - 1, _level) + 1 AS _first",
            "shiftright(end, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        # Skip a boundary block if its sibling is also in the interval; the next level covers both.
        .selectExpr(
            by,
            "cover",
            "_level",
            "stack(2, IF(_first & 1 = 1, _first, NULL), IF(_last & 1 = 0, _last, NULL)) AS _block",
        )
        .dropna(subset="_block")
        .groupBy(by, "_level", "_block")
        .agg(F.max("cover").alias("cover"))
    )
    levels = materialize(
        blocks.groupBy(by).agg(F.collect_set("_level").alias("_levels"))
    )
    max_cover_by_point = (
        points.select(by, "point")
        .distinct()
        .join(levels, by)
        .select(by, "point", F.explode("_levels").alias("_level"))
        .withColumn("_block", F.expr("shiftright(point, _level)"))
        .join(blocks, [by, "_level", "_block"])
        .groupBy(by, "point")
        .agg(F.max("cover").alias("cover"))
    )
    return points.join(materialize(max_cover_by_point), [by, "point"], "left")
