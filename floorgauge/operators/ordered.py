"""Skew-tolerant running sums and maxima.

A window function sorts each group in a single task, which becomes a bottleneck when one machine or
product dominates a table. ``with_running_aggregates`` checks group sizes first. If a group is too
large, it range-partitions the rows into slices, applies the window within each slice, and merges in
the aggregates of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorgauge.sources.scratch import materialize

# Session config key and default for the row count up to which a group always stays in one task.
MAX_GROUP_ROWS = "spark.floorgauge.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000

# Slices are hash-partitioned across tasks, so each task needs several for the load to balance.
_SLICES_PER_TASK = 4
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate from a group's first row through the current or previous row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def over(self, by: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*by).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a cumulative sum that includes the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Build a cumulative maximum that includes the current row."""
    return RunningAggregate(value, F.max, F.greatest)


def max_before(value: Column | str) -> RunningAggregate:
    """Build a cumulative maximum over the preceding rows, which is null for the first row.

    For a struct that starts with the ordering columns, this is equivalent to ``lag``.
    """
    return RunningAggregate(value, F.max, F.greatest, last_row=-1)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    slices: int | None = None,
) -> DataFrame:
    """Add running aggregates per group. Each step may reference columns added by earlier steps.

    ``order`` is ascending and must be unique within a group. Checking group sizes costs a scan of
    ``df``; to avoid it, pass ``slices`` computed by ``slices_needed`` on a cheaper DataFrame with
    equally large groups.
    """
    slices = slices or slices_needed(df, by)
    if slices == 1:
        for step in steps:
            df = df.withColumns(
                {name: agg.over(by, order) for name, agg in step.items()}
            )
        return df

    # Range boundaries are sampled, so materialize the slice assignments to keep them stable.
    partitioned = df.repartitionByRange(slices, *by, *order)
    df = materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
    for step in steps:
        df = _accumulate_slices(df, by, order, step)
    return df.drop(_SLICE_COLUMN)


def slices_needed(df: DataFrame, by: Sequence[str]) -> int:
    """Return the slice count for ``df``: 1 if every group is small or fits an average partition."""
    conf = df.sparkSession.conf
    max_group_rows = int(conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    largest_size, total_rows = (
        df.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    if largest_size is None or largest_size <= max(
        max_group_rows, total_rows / num_partitions
    ):
        return 1
    return _SLICES_PER_TASK * min(num_partitions, ceil(total_rows / max_group_rows))


def _accumulate_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_key = [*by, _SLICE_COLUMN]
    preceding_slices = (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        df.groupBy(*partition_key)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in step.items()))
        .select(
            F.struct(*partition_key).alias("_part"),
            F.struct(
                *(
                    agg.aggregate(name).over(preceding_slices).alias(name)
                    for name, agg in step.items()
                )
            ).alias("_carried"),
            F.count("*").over(preceding_slices).alias("_earlier_slices"),
        )
        .filter("_earlier_slices > 0")
    )
    # Only a slice's first group can span earlier slices, so at most one row per slice is broadcast.
    joined = df.join(
        F.broadcast(prefix_aggs), F.struct(*partition_key) == F.col("_part"), "left"
    )
    merged_columns = {
        name: agg.merge(F.col("_carried")[name], agg.over(partition_key, order))
        for name, agg in step.items()
    }
    return joined.withColumns(merged_columns).drop(*prefix_aggs.columns)
