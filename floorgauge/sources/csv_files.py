"""Lossless CSV reading and writing.

Files are UTF-8 with a header and RFC 4180 quoting. An empty field is null and ``""`` is an empty
string. Values may contain line breaks, so files are not splittable: export large tables as
multiple files. For the same reason, gzip does not reduce parallelism. A directory may contain
both compressed and uncompressed files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from floorgauge.sources.schema import Table

CORRUPT_RECORD_COLUMN = "unparsed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compress: bool = True) -> None:
    """Write a DataFrame to a new directory of CSV files, gzipped unless ``compress`` is False."""
    options = _CSV_OPTIONS | (_GZIP_OPTIONS if compress else {})
    df.write.options(**options, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, table: Table, crlf: bool = False
) -> DataFrame:
    """Read CSV files using a table's schema; a header that does not match it is an error.

    The extra ``CORRUPT_RECORD_COLUMN`` holds the raw text of records that do not fit the schema.
    """
    return (
        spark.read.schema(f"{table.ddl}, {CORRUPT_RECORD_COLUMN} string")
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            lineSep="\r\n" if crlf else "\n",
            enforceSchema=False,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            # Spark reads strings equal to this sentinel as null, so it must not occur in any file.
            nullValue=uuid4().hex,
        )
        .csv(path)
    )
