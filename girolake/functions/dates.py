"""Date, period and duration expressions in UTC, independent of the session time zone."""

from datetime import date

GRAINS = ("day", "week", "month", "quarter", "year")


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def start_of(day: date) -> str:
    """Return midnight UTC on ``day`` as a literal, which allows Parquet predicate pushdown."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def period_start(day: str, grain: str) -> str:
    """Truncate ``day`` to the given time grain. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    return day if grain == "day" else f"trunc({day}, '{grain}')"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return period_start(utc_day(timestamp), "month")


def date_key(day: str) -> str:
    """Convert a date to the yyyymmdd integer key of the calendar dimension."""
    return f"(year({day}) * 10000L + month({day}) * 100 + day({day}))"


def minutes_between(start: str, end: str) -> str:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return f"((unix_micros({end}) - unix_micros({start})) DIV 60000000)"


def month_before(value: str, month: str, *partition_cols: str) -> str:
    """Lag ``value`` by one calendar month in a monthly series; null if that month is missing."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    window = f"OVER ({partition_clause} ORDER BY {month})"
    return f"if(lag({month}) {window} = add_months({month}, -1), lag({value}) {window}, NULL)"
