"""Data quality check types and a runner that evaluates them in a single query."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from girolake.functions import columns, one_of, short_key
from girolake.operators.reshape import constant_table, union_all
from girolake.sources.catalog import TEXT, schema_of
from girolake.warehouse import Warehouse

Severity = Literal["error", "warn"]

RESULT_SCHEMA = schema_of(
    test_name=TEXT,
    model=TEXT,
    column_name=TEXT,
    parent_model=TEXT,
    severity=TEXT,
    failures=LongType(),
    failing_rows=LongType(),
    status=TEXT,
)

_CHECK_METADATA_SCHEMA = pa.schema(
    {
        "number": "int32",
        "test_name": "string",
        "model": "string",
        "column_name": "string",
        "parent_model": "string",
        "severity": "string",
        "counts_values": "bool",
    }
)


@dataclass(frozen=True)
class Comparison:
    """A query that combines several models as input to cross-model checks."""

    define: Callable[..., DataFrame]
    models: tuple[str, ...]

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Build the comparison DataFrame from the warehouse's models."""
        return self.define(*(warehouse[model] for model in self.models))


@dataclass(frozen=True)
class Check:
    """A data quality check, expressed as a constraint on value counts.

    Attributes:
        test_name: The check type or a custom check name.
        model: The table being checked.
        column_name: The column being checked, or ``*``.
        suspect: SQL expression for the grouping key; null for rows that cannot fail.
        severity: Whether a failure is an error or a warning about a known source issue.
        tolerated: Maximum number of rows allowed per value.
        counts_values: Whether ``failures`` counts distinct failing values instead of rows.
        parent: The referenced table and column in which a value must exist to pass.
        comparison: Optional query to check instead of ``model``.
    """

    test_name: str
    model: str
    column_name: str
    suspect: str
    severity: Severity = "error"
    tolerated: int = 0
    counts_values: bool = False
    parent: tuple[str, str] | None = None
    comparison: Comparison | None = None

    @property
    def tables(self) -> set[str]:
        """The names of all tables that the check reads."""
        input_tables = set(self.comparison.models) if self.comparison else {self.model}
        return input_tables | {self.parent[0]} if self.parent else input_tables


def no_row_where(
    test_name: str,
    model: str,
    condition: str,
    column: str = "*",
    severity: Severity = "error",
    comparison: Comparison | None = None,
) -> Check:
    """Build a check that fails for each row matching ``condition``."""
    violation_expr = f"if({condition}, '', NULL)"
    return Check(
        test_name, model, column, violation_expr, severity, comparison=comparison
    )


def not_null(model: str, column: str, severity: Severity = "error") -> Check:
    """Build a check that fails for each row where ``column`` is null."""
    return no_row_where("not_null", model, f"{column} IS NULL", column, severity)


def unique(model: str, column: str) -> Check:
    """Build a check that fails for each duplicated non-null value."""
    return Check("unique", model, column, column, tolerated=1, counts_values=True)


def unique_combination(model: str, grain: Sequence[str]) -> Check:
    """Build a check that fails for each duplicated composite key, treating nulls as equal."""
    key_expr = f"to_json(struct({', '.join(grain)}))"
    return Check(
        "grain", model, ",".join(grain), key_expr, tolerated=1, counts_values=True
    )


def accepted_values(
    model: str, column: str, values: Iterable[str], severity: Severity = "error"
) -> Check:
    """Build a check that fails for each distinct non-null value not in ``values``."""
    violation_expr = f"if({one_of(column, values)}, NULL, {column})"
    return Check(
        "accepted_values", model, column, violation_expr, severity, counts_values=True
    )


def relationship(
    model: str, column: str, parent: tuple[str, str], severity: Severity = "error"
) -> Check:
    """Build a check that fails for each row whose non-null foreign key is not in ``parent``."""
    return Check("relationships", model, column, column, severity, parent=parent)


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, pass or fail, with ``failures``, ``failing_rows`` and ``status``.

    Each table is scanned once for the values its checks need. A single aggregation by check and
    value then evaluates all checks without joining the tables. Partial aggregation before the
    shuffle collapses repeated values, so hot keys do not cause skew. Values are shuffled as
    their :func:`short_key`, regardless of length.
    """
    if not checks:
        return warehouse.spark.createDataFrame([], RESULT_SCHEMA)
    metadata_df = constant_table(
        warehouse.spark,
        _CHECK_METADATA_SCHEMA,
        [(i, *_get_check_metadata(check)) for i, check in enumerate(checks)],
    )
    return metadata_df.join(
        _count_failures(warehouse, checks), "number", "left"
    ).select(
        *columns("test_name", "model", "column_name", "parent_model", "severity"),
        *columns(
            failures="coalesce(if(counts_values, bad_values, bad_rows), 0)",
            failing_rows="coalesce(bad_rows, 0)",
            status="if(bad_rows IS NULL, 'PASS', upper(severity))",
        ),
    )


def get_overall_status(results: DataFrame) -> str:
    """Return the most severe status in the check results: PASS, WARN or ERROR."""
    statuses = {row.status for row in results.select("status").collect()}
    return next((status for status in ("ERROR", "WARN") if status in statuses), "PASS")


def _get_check_metadata(check: Check) -> tuple:
    parent_model = check.parent[0] if check.parent else None
    identifiers = (check.test_name, check.model, check.column_name, parent_model)
    return (*identifiers, check.severity, check.counts_values)


def _count_failures(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Count failing values and rows for each failed check, keyed by its index in ``checks``."""
    entries_by_source: dict[str | Comparison, list[tuple[int, str, bool]]] = (
        defaultdict(list)
    )
    for index, check in enumerate(checks):
        entries_by_source[check.comparison or check.model].append(
            (index, f"string({check.suspect})", False)
        )
        if check.parent:
            parent_model, parent_column = check.parent
            entries_by_source[parent_model].append(
                (index, f"string({parent_column})", True)
            )

    def stack_values(
        source: str | Comparison, entries: list[tuple[int, str, bool]]
    ) -> DataFrame:
        df = (
            source.rows(warehouse)
            if isinstance(source, Comparison)
            else warehouse[source]
        )
        any_not_null = (
            f"coalesce({', '.join(expr for _, expr, _ in entries)}) IS NOT NULL"
        )
        stack_args = ", ".join(str(arg) for entry in entries for arg in entry)
        stack_expr = (
            f"stack({len(entries)}, {stack_args}) AS (number, value, is_parent)"
        )
        return (
            df.filter(any_not_null).selectExpr(stack_expr).filter("value IS NOT NULL")
        )

    max_occurrences = (
        f"array({', '.join(str(check.tolerated) for check in checks)})[number]"
    )
    return (
        union_all(
            stack_values(source, entries)
            for source, entries in entries_by_source.items()
        )
        .groupBy(*columns("number", **short_key(["value"])))
        .agg(*columns(occurrences="count(*)", has_parent="bool_or(is_parent)"))
        .filter(f"NOT has_parent AND occurrences > {max_occurrences}")
        .groupBy("number")
        .agg(*columns(bad_values="count(*)", bad_rows="sum(occurrences)"))
    )
