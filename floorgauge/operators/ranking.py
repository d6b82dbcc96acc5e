"""Row numbering, ranking, Pareto shares and exact medians."""

from collections.abc import Sequence
from itertools import accumulate as running_totals
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorgauge.operators.ordered import (
    with_running_aggregates,
    running_sum,
    slices_needed,
)
from floorgauge.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row index, below the partition ID.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(rows: DataFrame, name: str, after: int = 0) -> NumberedRows:
    """Number rows consecutively from ``after + 1``, in their current order and without a shuffle.

    The rows are materialized first, so the numbers are stable across repeated reads and task
    retries. Only one count per partition is collected to the driver.
    """
    materialized_df = materialize(
        rows.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright({name}, {_POSITION_BITS}) AS INT)"
    counts = dict(materialized_df.groupBy(F.expr(partition_id)).count().collect())
    sizes = [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]
    offsets = ", ".join(
        f"{offset}L" for offset in running_totals(sizes, initial=after + 1)
    )
    row_number = F.expr(
        f"array({offsets})[{partition_id}] + {name} % {1 << _POSITION_BITS}"
    )
    return NumberedRows(materialized_df.withColumn(name, row_number), sum(sizes))


def rank_all(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Rank all rows from 1, using a distributed sort to avoid a single-partition window."""
    ranked_df = number_rows(rows.orderBy(*order), name).rows
    return ranked_df.withColumn(name, F.col(name).cast("int"))


def rank_within(group_cols: Sequence[str], value_col: str, tiebreaker: str) -> Column:
    """Rank from 1 within each group, by ``value_col`` descending, then ``tiebreaker`` ascending.

    With a top-N filter on the rank, Spark limits each group before the shuffle.
    """
    return F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(value_col), tiebreaker)
    )


def pareto(
    df: DataFrame, group_cols: Sequence[str], value_col: str, cause_col: str
) -> DataFrame:
    """Add ``share``, ``running_share`` and ``pareto_rank``, given one row per group and cause.

    Causes come from a code list, so group size is bounded. Shares are null when the total is zero.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col), cause_col)

    def window_sum(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.sum(value_col).over(frame).cast("double")

    total = window_sum(Window.unboundedFollowing)
    return df.withColumns(
        {
            "share": F.try_divide(F.col(value_col).cast("double"), total),
            "running_share": F.try_divide(window_sum(Window.currentRow), total),
            "pareto_rank": F.row_number().over(window),
        }
    )


def exact_median(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` of a non-null column per group. Scans ``rows`` more than once.

    Unlike the built-in median, this never holds a group's values in one task's memory.
    """
    sizes_df = materialize(rows.groupBy(*group_cols).agg(F.count("*").alias("_size")))
    histogram_df = (
        rows.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_times"))
        .join(sizes_df, list(group_cols))
    )
    running_aggs = {"_through": running_sum("_times")}
    # Keep the middle values: those with at most half the rows below and at most half above.
    return (
        with_running_aggregates(
            histogram_df,
            group_cols,
            [value_col],
            running_aggs,
            slices=slices_needed(rows, group_cols),
        )
        .filter("2 * _through >= _size AND 2 * (_through - _times) <= _size")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
