"""Shared Spark SQL expressions.

Each helper takes and returns SQL expression strings for use in ``where``, ``selectExpr`` or
:func:`columns`. All expressions run as built-in, code-generated functions.
"""

from girolake.functions.dates import (
    date_key,
    minutes_between,
    month_before,
    period_start,
    start_of,
    utc_day,
    utc_month,
)
from girolake.functions.expressions import (
    classify,
    columns,
    digest_of,
    let,
    literal,
    one_of,
    row_hash,
    short_key,
    translate,
)
from girolake.functions.money import ratio, total, total_or_zero, total_where
from girolake.functions.text import natural_key, or_unknown, strip, surrogate_key

__all__ = [
    "classify",
    "columns",
    "date_key",
    "digest_of",
    "let",
    "literal",
    "minutes_between",
    "month_before",
    "natural_key",
    "one_of",
    "or_unknown",
    "period_start",
    "ratio",
    "row_hash",
    "short_key",
    "start_of",
    "strip",
    "surrogate_key",
    "total",
    "total_or_zero",
    "total_where",
    "translate",
    "utc_day",
    "utc_month",
]
