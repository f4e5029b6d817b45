"""Helpers for column lists, hashes, literals and code lookups."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(*kept: str, **derived: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``: ``columns("id", cents="usd * 100")``.

    In a ``select``, a derived column may reference earlier ones as lateral column aliases.
    """
    aliased = (f"{expression} AS `{name}`" for name, expression in derived.items())
    return [F.expr(expression) for expression in (*kept, *aliased)]


def let(body: str, /, **bindings: str) -> str:
    """Bind variables in ``body``. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def row_hash(column_names: Iterable[str]) -> str:
    """Return a 64-bit hash of the columns, including null flags because Spark skips nulls."""
    return f"xxhash64({_with_null_flags(column_names)})"


def short_key(column_names: Sequence[str]) -> dict[str, str]:
    """Return two hash columns that replace wide columns in equality comparisons.

    The hashes are independent and total 96 bits. The probability of any collision among ten
    billion distinct values is below one in a billion.
    """
    return {
        "key_high": row_hash(column_names),
        "key_low": f"hash({_with_null_flags(column_names)})",
    }


def digest_of(hash_col: str) -> str:
    """Aggregate a hash column into an order-independent checksum string."""
    return f"concat_ws(':', count(*), sum(CAST({hash_col} AS DECIMAL(20, 0))))"


def literal(value: str | date | None) -> str:
    """Format a string, date or None as a safely escaped SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape "{" too: Spark applies ${name} variable substitution even inside quotes.
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", value)
    return f"'{escaped}'"


def one_of(code: str, values: Iterable[str]) -> str:
    """Build an IN predicate testing ``code`` against ``values``; null if ``code`` is null."""
    return f"({code} IN ({', '.join(map(literal, values))}))"


def classify(code: str, categories: Mapping[str, Iterable[str]], default: str) -> str:
    """Map ``code`` to its category name, or to ``default`` if it is unmapped or null."""
    cases = (
        f"WHEN {one_of(code, codes)} THEN {literal(name)}"
        for name, codes in categories.items()
    )
    return f"CASE {' '.join(cases)} ELSE {literal(default)} END"


def translate(code: str, labels: Mapping[str, str], default: str) -> str:
    """Map ``code`` to its label, or to ``default`` if it is unmapped or null."""
    cases = (
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {' '.join(cases)} ELSE {literal(default)} END"


def _with_null_flags(column_names: Iterable[str]) -> str:
    return ", ".join(f"isnull({name}), {name}" for name in column_names)
