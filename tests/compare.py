"""Test helpers for running SQL definitions in DuckDB and comparing the results with Spark's."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from floorgauge.definitions import expand_includes


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement, which may include ``{{definitions}}``, on a folder of Parquet tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(expand_includes(sql)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignoring: Sequence[str] = (),
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (_to_sorted_table(data, ignoring) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not left.equals(right):
            index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def lines(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as sorted strings, with up to four decimal places and timestamps in UTC."""

    def format_value(value: object) -> str:
        if isinstance(value, float | Decimal):
            return f"{value:.4f}".rstrip("0").rstrip(".")
        return f"{value:%m-%dT%H:%M}" if isinstance(value, datetime) else str(value)

    table = df.select(*columns or "*").toArrow()
    return sorted(
        " ".join(map(format_value, row.values())) for row in table.to_pylist()
    )


def count_rows_written(warehouse: str | Path) -> int:
    """Count the rows written to a warehouse across all tables and versions."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(warehouse).rglob("*.parquet")
    )


def _to_sorted_table(data: DataFrame | pa.Table, ignoring: Sequence[str]) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select([name for name in table.column_names if name not in ignoring])
    sort_fields = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_fields])
