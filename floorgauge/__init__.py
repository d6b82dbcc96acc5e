"""Equipment effectiveness analytics for molding plants, on Apache Spark.

Jobs and reports are functions that take ``(spark, source)``. The source is a folder of Parquet
tables, a warehouse folder, or tables that are already open (see ``floorgauge.sources.tables``).
"""

__version__ = "0.1.0"
