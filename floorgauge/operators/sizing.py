"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle partition
count. Highly compressible rows can need many times that size in memory to be sorted or hashed.
"""

from math import ceil

from pyspark.sql import DataFrame

# Session config key and default for the number of rows each task should hold in memory.
ROWS_PER_TASK = "spark.floorgauge.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 400_000


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to use every core and stay within ``ROWS_PER_TASK``."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    return max(ceil(df.count() / rows_per_task), spark.sparkContext.defaultParallelism)


def join_parents(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Run an inner shuffle hash join that builds on ``parent_df`` and streams ``child_df``.

    To avoid counting ``parent_df``, pass ``estimate_task_count`` of a cheaper, equally large frame.
    """
    num_tasks = num_tasks or estimate_task_count(parent_df)
    # Spark can split skewed join partitions only in a shuffle that it planned itself.
    if num_tasks > int(parent_df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        child_df, parent_df = (
            df.repartition(num_tasks, join_key) for df in (child_df, parent_df)
        )
    return child_df.join(parent_df.hint("shuffle_hash"), join_key)
