"""Data quality checks for log inbox entries. Redelivered duplicates are reported once."""

from pyspark.sql import DataFrame, SparkSession

from floorgauge.operators.constraints import MISSING, OVERSIZED, RULE, list_violations
from floorgauge.plans.inbox import LOG_CHECKS
from floorgauge.sources.model import LOG_INBOX
from floorgauge.sources.tables import Source, open_tables


def _violations(
    spark: SparkSession, source: Source, check_kind: str, label_col: str
) -> DataFrame:
    checks = [check for check in LOG_CHECKS if check.kind == check_kind]
    return list_violations(
        open_tables(spark, source)[LOG_INBOX], "entry_id", checks, label_col
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """List missing required values per entry. Columns with a default are not required."""
    return _violations(spark, source, MISSING, "column_name")


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List time, shift type and quantity rule violations per entry. Nulls pass every rule."""
    return _violations(spark, source, RULE, "rule_name")


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """List each entry's values that exceed the length or range of the target log column."""
    return _violations(spark, source, OVERSIZED, "column_name")
