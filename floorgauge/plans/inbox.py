"""Mappings from inbox entries to their target tables, and the validation checks derived from them.

Constraints are declared once, on the tables. The audits, loaders and streaming job all get their
checks from this module.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.operators.constraints import (
    RULE,
    Check,
    violation_labels,
    bounds_checks,
    present,
    rule_checks,
)
from floorgauge.sources.model import (
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DIM_PRODUCT,
    DIM_SCRAP_REASON,
    DOWNTIME_EVENTS,
    LOG_INBOX,
    MASTER_INBOX,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.schema import Field, Table, id_partition_expr
from floorgauge.sources.warehouse import Transaction

_REASONS_FIELD = Field("reasons", "array<string>")
LOG_QUARANTINE = Table(
    "log_quarantine",
    (*LOG_INBOX.fields, _REASONS_FIELD),
    partition=id_partition_expr("entry_id"),
)
MASTER_QUARANTINE = Table("master_quarantine", (*MASTER_INBOX.fields, _REASONS_FIELD))


@dataclass(frozen=True)
class InboxRoute:
    """Mapping from an inbox to one target table.

    ``selects`` is the SQL predicate that matches the table's entries. Each target column is read
    from the inbox column of the same name, unless overridden in ``renamed``.
    """

    inbox: Table
    selects: str
    table: Table
    renamed: Mapping[str, str]

    @property
    def origins(self) -> dict[str, str]:
        """Mapping from target column to source column, for the columns that the inbox supplies."""
        candidates = {name: self.renamed.get(name, name) for name in self.table.columns}
        return {
            name: source
            for name, source in candidates.items()
            if source in self.inbox.columns
        }

    def requirements(self) -> list[Check]:
        """Return the not-null and row rule checks for this table's entries."""
        not_null_checks = [
            present(source)
            for field, source in self._supplied()
            if field.required and field.default is None
        ]
        return [
            c.only_where(self.selects)
            for c in not_null_checks + rule_checks(self.table, self.origins)
        ]

    def bounds(self) -> list[Check]:
        """Return bounds checks for the inbox columns, based on the target column types."""
        return [
            check
            for field, source in self._supplied()
            for check in bounds_checks(field, source)
        ]

    def values(self) -> dict[str, Column]:
        """Return the target columns as inbox expressions, with defaults for missing values."""
        exprs = {name: F.col(source) for name, source in self.origins.items()}
        for field in self.table.fields:
            if field.default is not None:
                source_expr = exprs.get(field.name, F.lit(None))
                exprs[field.name] = F.coalesce(source_expr, F.lit(field.default))
        return exprs

    def _supplied(self) -> list[tuple[Field, str]]:
        source_columns = self.origins
        return [
            (f, source_columns[f.name])
            for f in self.table.fields
            if f.name in source_columns
        ]


def _build_log_route(log: Table, **column_mapping: str) -> InboxRoute:
    if SHIFT_LOG in log.parents:
        column_mapping["shift_log_id"] = "shift_entry_id"
    return InboxRoute(LOG_INBOX, f"log_name = '{log.name}'", log, column_mapping)


def _build_master_route(dim_name: str, dimension: Table) -> InboxRoute:
    _, code_column, name_column, *_ = dimension.columns
    column_mapping = {code_column: "code", name_column: "display_name"}
    return InboxRoute(
        MASTER_INBOX, f"dim_name = '{dim_name}'", dimension, column_mapping
    )


LOG_ROUTES = (
    _build_log_route(
        SHIFT_LOG, shift_start_time="start_time", shift_end_time="end_time"
    ),
    _build_log_route(DOWNTIME_EVENTS, downtime_reason_code="reason_code"),
    _build_log_route(PRODUCTION_LOG),
    _build_log_route(QUALITY_LOG, scrap_reason_code="reason_code"),
)

MASTER_ROUTES = (
    _build_master_route("machine", DIM_MACHINE),
    _build_master_route("product", DIM_PRODUCT),
    _build_master_route("downtime_reason", DIM_DOWNTIME_REASON),
    _build_master_route("scrap_reason", DIM_SCRAP_REASON),
)


def _build_route_check(name: str, routes: tuple[InboxRoute, ...]) -> Check:
    return Check(RULE, name, f"NOT ({' OR '.join(route.selects for route in routes)})")


# Each log entry is checked against the bounds of all four logs, regardless of its target.
LOG_CHECKS = (
    present("log_name"),
    _build_route_check("known_log", LOG_ROUTES),
    *(check for route in LOG_ROUTES for check in route.requirements()),
    *dict.fromkeys(check for route in LOG_ROUTES for check in route.bounds()),
)

MASTER_CHECKS = (
    present("dim_name"),
    _build_route_check("known_dimension", MASTER_ROUTES),
    *(check for route in MASTER_ROUTES for check in route.requirements()),
    *(
        check.only_where(route.selects)
        for route in MASTER_ROUTES
        for check in route.bounds()
    ),
)


def validate_log_entries(
    inbox_df: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the distinct ``columns`` of log entries with rejection ``reasons``, empty if valid."""
    return inbox_df.select(
        *columns, violation_labels(LOG_CHECKS).alias("reasons")
    ).distinct()


def quarantine(draft: Transaction, table: Table, entries: DataFrame) -> None:
    """Append entries with rejection ``reasons`` to a quarantine table, skipping existing ones."""
    draft.append_new(table, entries.filter("size(reasons) > 0"))
