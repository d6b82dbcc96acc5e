"""Table constraints implemented as DataFrame checks, since Parquet does not enforce any."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.operators.combine import (
    run_concurrently,
    union_by_name,
    union_with_label,
)
from floorgauge.operators.duplicates import find_duplicate_ids, find_duplicate_keys
from floorgauge.operators.selection import (
    id_bit,
    id_block_of,
    find_missing_ids,
    materialize_lookup,
)
from floorgauge.sources.schema import ConstraintError, Dimension, Field, Table
from floorgauge.sources.tables import Tables

MISSING = "missing"
RULE = "rule"
OVERSIZED = "oversized"
DUPLICATE = "repeated"
UNKNOWN_KEY = "unknown_key"
ALL_ROWS = "all_rows"


class TableStats(NamedTuple):
    """A table's row count and maximum key (0 if there is none)."""

    size: int
    highest_key: int


class Check(NamedTuple):
    """A constraint, violated when the SQL predicate ``broken`` is true. A null result passes."""

    kind: str
    name: str
    broken: str

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.name}"

    def only_where(self, condition: str) -> Check:
        return self._replace(broken=f"{condition} AND ({self.broken})")


def present(column: str) -> Check:
    """Build a NOT NULL check for ``column``."""
    return Check(MISSING, column, f"{column} IS NULL")


def bounds_checks(target: Field, column: str) -> list[Check]:
    """Build checks that ``column`` fits the maximum length or numeric range of ``target``, if any."""
    if target.max_length is not None:
        return [Check(OVERSIZED, column, f"length({column}) > {target.max_length}")]
    if target.type.startswith(("int", "decimal")):
        cast_fails = (
            f"{column} IS NOT NULL AND try_cast({column} AS {target.type}) IS NULL"
        )
        return [Check(OVERSIZED, column, cast_fails)]
    return []


def rule_checks(
    table: Table, column_mapping: Mapping[str, str] | None = None
) -> list[Check]:
    """Build checks for a table's row rules, substituting columns from ``column_mapping`` if given."""
    names = column_mapping or {name: name for name in table.columns}
    return [
        Check(RULE, name, f"NOT ({rule.format_map(names)})")
        for name, rule in table.rules.items()
    ]


def row_checks(table: Table, columns: Sequence[str]) -> list[Check]:
    """Return the NOT NULL checks and bounds checks for ``columns``, then the table's rule checks."""
    fields = [field for field in table.fields if field.name in columns]
    checks = [present(field.name) for field in fields if field.required]
    checks += [check for field in fields for check in bounds_checks(field, field.name)]
    return checks + rule_checks(table)


def violates_any(checks: Sequence[Check]) -> Column:
    """Return a non-null boolean column that is true if the row violates any check."""
    return F.expr(
        "(" + " OR ".join(f"({check.broken})" for check in checks) + ") IS TRUE"
    )


def violation_labels(checks: Sequence[Check]) -> Column:
    """Return an array column with the labels of the violated checks, empty for valid rows."""
    labels = ", ".join(f"IF({check.broken}, '{check.label}', NULL)" for check in checks)
    return F.when(
        violates_any(checks), F.expr(f"array_compact(array({labels}))")
    ).otherwise(F.array())


def list_violations(
    rows: DataFrame, key: str, checks: Sequence[Check], output_column: str
) -> DataFrame:
    """Return one row per key and violated check, with the check name in ``output_column``."""
    check_names = ", ".join(
        f"IF({check.broken}, '{check.name}', NULL)" for check in checks
    )
    return (
        rows.filter(violates_any(checks))
        .selectExpr(key, f"explode(array({check_names})) AS {output_column}")
        .dropna(subset=output_column)
        .distinct()
    )


def missing_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign keys with no matching parent, each with its ``row_count``."""
    key_counts = (
        children.dropna(subset=key).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parents, key, "left_anti")


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null id ``key`` has no parent, without enumerating valid ids."""
    return children.join(
        materialize_lookup(find_missing_ids(children, parents, key)).rows,
        key,
        "left_semi",
    )


def count_violations(rows: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Count the rows that violate each table constraint. Every row with a duplicate key counts.

    The result has ``label`` and ``row_count`` columns. The ``ALL_ROWS`` label holds the total count.
    """
    duplicates = {
        name: find_duplicate_keys(rows, key)
        for name, key in table.alternate_keys.items()
    }
    if table.key in rows.columns:
        duplicates[table.key] = find_duplicate_ids(rows, table.key)
    total = F.expr("coalesce(sum(row_count), 0) AS row_count")
    duplicate_counts = {
        f"{DUPLICATE}:{name}": df.dropna().agg(total) for name, df in duplicates.items()
    }
    counts = _count_row_violations(rows, table, parents)
    return (
        counts.union(union_with_label("label", duplicate_counts))
        if duplicate_counts
        else counts
    )


def _count_row_violations(rows: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Count row-level and foreign key violations in a single scan."""
    checks = row_checks(table, rows.columns)

    # Join small parent tables per row, and large ones after aggregating to distinct keys.
    large_parents = [parent for parent in table.parents if not parent.short]
    for parent in table.parents:
        if parent.short:
            rows, fk_check = _join_parent_keys(rows, parent, parents)
            checks.append(fk_check)
    count_exprs = {ALL_ROWS: "count(*)"} | {
        check.label: f"count_if({check.broken})" for check in checks
    }
    rows = rows.groupBy(*(parent.key for parent in large_parents)).agg(
        *(F.expr(f"{expr} AS `{label}`") for label, expr in count_exprs.items())
    )

    subtotals = {label: f"`{label}`" for label in count_exprs}
    for parent in large_parents:
        rows, fk_check = _join_parent_keys(rows, parent, parents)
        subtotals[fk_check.label] = f"IF({fk_check.broken}, {ALL_ROWS}, 0)"
    totals = (
        f"'{label}', coalesce(sum({expr}), 0)" for label, expr in subtotals.items()
    )
    return rows.selectExpr(f"explode(map({', '.join(totals)})) AS (label, row_count)")


def _join_parent_keys(
    rows: DataFrame, parent: Table, parents: Tables
) -> tuple[DataFrame, Check]:
    match_flag = f"_in_{parent.name}"
    parent_keys = (
        parents[parent].selectExpr(parent.key, f"true AS {match_flag}").distinct()
    )
    fk_check = Check(
        UNKNOWN_KEY, parent.key, f"{parent.key} IS NOT NULL AND {match_flag} IS NULL"
    )
    return rows.join(parent_keys, parent.key, "left"), fk_check


def enforce_constraints(rows: DataFrame, table: Table, parents: Tables) -> int:
    """Raise if any row violates a constraint of ``table``; otherwise return the row count."""
    return enforce_all(parents.with_views({table: rows}), [table])[table].size


def enforce_all(tables: Tables, checked: Sequence[Table]) -> dict[Table, TableStats]:
    """Raise if any ``checked`` table violates a constraint; otherwise return each table's stats.

    Valid tables need a single precheck query. Violations are counted only if it detects any.
    """
    if not checked:
        return {}
    precheck = {row.name: row for row in _precheck_keys(tables, checked).collect()}
    if flagged_keys := {name for name, row in precheck.items() if row.suspect}:

        def collect_violations(table: Table) -> dict[str, int]:
            # Duplicates flag the table's own key, so skip the duplicate search if it is not flagged.
            count_fn = (
                count_violations if table.key in flagged_keys else _count_row_violations
            )
            counts = sorted(count_fn(tables[table], table, tables).collect())
            return {
                label: count for label, count in counts if count and label != ALL_ROWS
            }

        spark = tables[checked[0]].sparkSession
        violations = run_concurrently(
            spark, [partial(collect_violations, table) for table in checked]
        )
        if invalid_tables := [
            (table.name, labels) for table, labels in zip(checked, violations) if labels
        ]:
            raise ConstraintError(*invalid_tables[0], **dict(invalid_tables[1:]))
    stats_by_key = {
        name: TableStats(row.size, row.highest or 0) for name, row in precheck.items()
    }
    return {table: stats_by_key.get(table.key, TableStats(0, 0)) for table in checked}


def _precheck_keys(tables: Tables, checked: Sequence[Table]) -> DataFrame:
    """Return table stats and a ``suspect`` flag for possible violations, per key column ``name``.

    Primary and foreign key values are aggregated into bitmasks before the shuffle.
    """
    parents = [p for table in checked for p in table.parents if p not in checked]

    def unpivot_keys(table: Table) -> DataFrame:
        rows, keys, is_invalid = tables[table], [table.key], F.lit(False)
        if table in checked:
            keys += [parent.key for parent in table.parents]
            is_invalid = violates_any(row_checks(table, rows.columns))
        stack_args = ", ".join(
            f"'{key}', {key == table.key}, CAST({key} AS BIGINT)" for key in keys
        )
        flagged = rows.withColumn("broken", is_invalid)
        return flagged.selectExpr(
            "broken", f"stack({len(keys)}, {stack_args}) AS (name, held, id)"
        )

    pk_mask = f"bit_or(IF(held, {id_bit('id')}, 0))"
    all_ids_mask = f"bit_or({id_bit('id')})"
    suspect_sql = f"any(broken) OR count_if(held) > bit_count({pk_mask}) OR {all_ids_mask} != {pk_mask}"
    block_stats = (
        union_by_name(map(unpivot_keys, dict.fromkeys([*checked, *parents])))
        .groupBy("name", id_block_of("id"))
        .agg(
            F.expr("count_if(held) AS size"),
            F.expr("max(IF(held, id, NULL)) AS highest"),
            F.expr(f"{suspect_sql} AS suspect"),
        )
    )
    duplicates = [
        find_duplicate_keys(tables[table], key).selectExpr(
            f"'{table.key}' AS name", "true AS suspect"
        )
        for table in checked
        for key in table.alternate_keys.values()
    ]
    agg_exprs = (
        "sum(size) AS size",
        "max(highest) AS highest",
        "any(suspect) AS suspect",
    )
    return (
        union_by_name([block_stats, *duplicates])
        .groupBy("name")
        .agg(*map(F.expr, agg_exprs))
    )


def enforce_unique(dimensions: Mapping[Dimension, DataFrame]) -> None:
    """Raise if any dimension contains a duplicate key or code."""
    values_by_column = {
        column: rows.selectExpr(f"CAST({column} AS STRING) AS value")
        for dimension, rows in dimensions.items()
        for column in (dimension.key, dimension.code)
    }
    duplicates = find_duplicate_keys(
        union_with_label("name", values_by_column), ["name", "value"]
    )
    counts = duplicates.groupBy("name").count().collect()
    if counts:
        raise ConstraintError(
            "master data", {f"{DUPLICATE}:{name}": count for name, count in counts}
        )
