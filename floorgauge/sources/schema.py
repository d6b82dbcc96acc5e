"""Table definitions: columns, constraints and storage layout."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# January 1 of 2000 and 2100 (UTC), in Unix seconds.
_YEAR_2000_EPOCH_SECONDS = 946_684_800
_YEAR_2100_EPOCH_SECONDS = 4_102_444_800

_OVERFLOW_ERROR_PATTERN = re.compile(r"(\w+)\.(\w+) cannot hold the value ")


class ConstraintError(ValueError):
    """Raised when rows violate constraints. ``violations`` holds the row count per constraint.

    If several tables were validated together, ``by_table`` holds the violations for each table.
    """

    def __init__(
        self,
        table_name: str,
        violations: Mapping[str, int],
        **other_tables: Mapping[str, int],
    ):
        self.table_name = table_name
        self.violations = dict(violations)
        self.by_table = {table_name: self.violations, **other_tables}
        details = ", ".join(
            f"{label} ({count})" for label, count in self.violations.items()
        )
        suffix = f"; so do {', '.join(other_tables)}" if other_tables else ""
        super().__init__(f"{table_name} breaks its constraints: {details}{suffix}")


@contextmanager
def oversized_as_constraint_error() -> Iterator[None]:
    """Re-raise a Spark job failure caused by an overflow in ``conform`` as ``ConstraintError``."""
    try:
        yield
    except Exception as error:
        if match := _OVERFLOW_ERROR_PATTERN.search(str(error)):
            raise ConstraintError(match[1], {f"oversized:{match[2]}": 1}) from error
        raise


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is used when an incoming row supplies no value."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: object = None


def text(
    name: str, max_length: int, required: bool = True, default: str | None = None
) -> Field:
    """Define a string column of at most ``max_length`` code points."""
    return Field(name, "string", required, max_length, default)


def unconstrained_fields(**types: str) -> tuple[Field, ...]:
    """Define nullable, unconstrained columns from ``name="type"`` arguments."""
    return tuple(
        Field(name, sql_type, required=False) for name, sql_type in types.items()
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key, if the table has one.

    ``rules`` are SQL check constraints, with column names in braces; a false result is a violation.
    ``parents`` are tables referenced by a foreign key column named after their primary key.
    ``unique`` maps the names of additional unique constraints to their columns.
    ``partition`` is a low-cardinality integer SQL expression that the warehouse partitions by, so
    that an update rewrites only the affected partitions. Each file is sorted by ``order``.
    ``short`` marks a small calendar or lookup table that does not grow with the number of machines.
    ``packed`` marks a large table that benefits from stronger compression.
    """

    name: str
    fields: tuple[Field, ...] = field(repr=False)
    rules: Mapping[str, str] = field(default_factory=dict, repr=False)
    parents: tuple[Table, ...] = field(default=(), repr=False)
    unique: Mapping[str, list[str]] = field(default_factory=dict, repr=False)
    partition: str | None = field(default=None, repr=False)
    order: tuple[str, ...] = field(default=(), repr=False)
    short: bool = field(default=False, repr=False)
    packed: bool = field(default=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def alternate_keys(self) -> dict[str, list[str]]:
        """The unique constraints other than the primary key."""
        return dict(self.unique)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to their declared types.

        A numeric overflow fails the job that evaluates it; the error names the table and column.
        """
        source_types = dict(df.dtypes)

        def build_cast_expr(column: Field) -> str:
            name = column.name
            message = f"{self.name}.{column.name} cannot hold the value "
            if source_types.get(name) == column.type:
                return name
            error_expr = f"IF({name} IS NULL, NULL, raise_error('{message}' || {name}))"
            return (
                f"coalesce(try_cast({name} AS {column.type}), {error_expr}) AS {name}"
            )

        return df.selectExpr(*map(build_cast_expr, self.fields))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame in a form that lets the optimizer eliminate joins with it."""
        null_exprs = (
            f"CAST(NULL AS {column.type}) {column.name}" for column in self.fields
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


class Dimension(Table):
    """A dimension table. Its second column is the natural key, a unique code used by the logs."""

    @property
    def code(self) -> str:
        return self.fields[1].name

    @property
    def alternate_keys(self) -> dict[str, list[str]]:
        return {self.code: [self.code], **self.unique}


def id_partition_expr(column: str) -> str:
    """Build an expression that partitions by id range, which keeps recent rows together.

    Ranges widen as ids grow, so one layout suits both a single plant and a whole fleet. Partition
    numbers wrap at 64, so that sparse or hashed ids cannot produce too many small files.
    """
    return f"CAST(sqrt(abs({column} / 131072)) AS INT) % 64"


def time_partition_expr(column: str) -> str:
    """Build an expression that partitions by four-week period, numbered chronologically.

    Mistyped timestamps before 2000 or after 2100 are clamped to the first or last period.
    """
    seconds = f"least(greatest(unix_seconds({column}), {_YEAR_2000_EPOCH_SECONDS}), {_YEAR_2100_EPOCH_SECONDS})"
    return f"nvl2({column}, {seconds} DIV {28 * 24 * 3600}, NULL)"
