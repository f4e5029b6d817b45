"""Reference implementations of the queries in plain DuckDB SQL, used to validate the Spark jobs.

Each package keeps one statement per result in its ``sql`` folder. The statements favour clarity
over scalability, reference the raw tables and each other by name, and assume a UTC session.

A name prefix selects a different input: ``scan_fct_transfers`` runs ``fct_transfers`` over the
lines of the CSV exports, ``delivered_fct_transfers`` over the full and incremental extracts, and
``combined_fct_transfers`` over the full extract and the CSV exports.
"""

import re
from functools import cache
from pathlib import Path

from girolake.sources.catalog import SOURCES

_TABLE_READ = re.compile(r"\b(FROM|JOIN)\s+(\w+)")
_OTHER_INPUTS = ("scan", "delivered", "combined")


def has_statement(name: str) -> bool:
    """Return whether ``name`` has a reference SQL statement. Estimates and fitted models do not."""
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name`` over the raw tables, with dependencies as CTEs."""
    ctes = (f"{dep} AS (\n{_text(dep)})" for dep in _resolve_dependencies(name))
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


@cache
def _text(name: str) -> str | None:
    """Return the SQL for ``name`` with any input prefix applied, or None if there is none."""
    if name in _find_sql_files():
        return _find_sql_files()[name].read_text(encoding="utf-8")
    prefix, _, base_name = name.partition("_")
    if prefix not in _OTHER_INPUTS or base_name not in _find_sql_files():
        return None

    def add_table_prefix(table_ref: re.Match) -> str:
        keyword, table = table_ref.groups()
        return (
            f"{keyword} {prefix}_{table}"
            if table in SOURCES or table in _find_sql_files()
            else table_ref[0]
        )

    return _TABLE_READ.sub(add_table_prefix, _text(base_name))


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    tables = (table for _, table in _TABLE_READ.findall(_text(name)) if _text(table))
    return tuple(
        dict.fromkeys(
            [*(dep for table in tables for dep in _resolve_dependencies(table)), name]
        )
    )
