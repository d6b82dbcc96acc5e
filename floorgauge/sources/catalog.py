"""Spark catalog integration: catalog tables as a source, and temporary views for SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorgauge.sources.model import LOGS, MASTER_DATA, TABLES
from floorgauge.sources.schema import Table
from floorgauge.sources.tables import Source, Tables, open_tables


def open_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Open the data model's tables found in a catalog database as a source."""
    table_names = {
        row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
    }

    def read_table(table: Table) -> DataFrame:
        # Drop table qualifiers: a union preserves bucketing only if its columns are unqualified.
        df = spark.table(f"{database}.{table.name}")
        return df.toDF(*df.columns)

    return Tables(
        {
            table: partial(read_table, table)
            for table in TABLES
            if table.name in table_names
        }
    )


def save_bucketed(
    spark: SparkSession, source: Source, database: str, buckets: int
) -> Tables:
    """Copy the logs and master data into an empty database, with the logs bucketed by shift.

    Aggregations and joins by shift then need no shuffle, which pays off when many reports read
    the same logs. Each bucket is read by one task, so avoid this for logs skewed toward one shift.
    """
    tables = open_tables(spark, source)
    for dimension in MASTER_DATA:
        tables[dimension].write.saveAsTable(
            f"{database}.{dimension.name}", format="parquet"
        )
    for log in LOGS:
        (
            tables[log]
            .repartition(buckets, "shift_log_id")
            .write.bucketBy(buckets, "shift_log_id")
            .sortBy("shift_log_id")
            .saveAsTable(f"{database}.{log.name}", format="parquet")
        )
    return open_catalog_tables(spark, database)


def create_views(tables: Tables) -> None:
    """Register each table as a temporary view with the same name, for use in ``spark.sql``."""
    for table in TABLES:
        if table in tables:
            tables[table].createOrReplaceTempView(table.name)
