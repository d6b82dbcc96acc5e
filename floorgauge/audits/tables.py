"""Validation of the log, dimension and fact tables against their declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorgauge.operators.combine import run_concurrently, union_with_label
from floorgauge.operators.constraints import count_violations
from floorgauge.plans.facts import open_star
from floorgauge.sources.model import DIMENSIONS, FACTS, LOGS
from floorgauge.sources.tables import Source


def constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count violating rows per table and constraint; ``all_rows`` is the table's total row count.

    Covers required values, lengths and numeric ranges, row rules, foreign keys, and uniqueness of
    keys, codes and grains. Use it on tables written by other tools, or to find out why a refresh
    would fail validation before running it.
    """
    star = open_star(spark, source)
    audited_tables = [table for table in (*LOGS, *DIMENSIONS, *FACTS) if table in star]
    counts = run_concurrently(
        spark, [partial(count_violations, star[t], t, star) for t in audited_tables]
    )
    counts_by_table = {table.name: df for table, df in zip(audited_tables, counts)}
    return union_with_label("table_name", counts_by_table).withColumnRenamed(
        "label", "check_name"
    )
