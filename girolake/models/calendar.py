"""The reporting calendar."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import (
    columns,
    date_key,
    literal,
    period_start,
    start_of,
    utc_day,
)
from girolake.operators.reshape import union_all

OBSERVED = "observed"


@dataclass(frozen=True)
class Calendar:
    """The inclusive UTC date range covered by the date dimension and the daily marts.

    Both bounds are None for an empty calendar.
    """

    first_day: date | None = date(2026, 1, 1)
    last_day: date | None = date(2026, 12, 31)

    def __post_init__(self) -> None:
        if self.first_day and self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before {self.first_day}"
            )

    @classmethod
    def parse(cls, text: str) -> "Calendar":
        """Parse a date range such as ``2026-01-01/2026-12-31``."""
        first_day, last_day = (
            map(date.fromisoformat, text.split("/")) if text else (None, None)
        )
        return cls(first_day, last_day)

    @classmethod
    def spanning(cls, *tables: DataFrame) -> "Calendar":
        """Create a calendar of full years spanning the earliest to the latest ``created_at``."""
        return cls(*_get_year_bounds(tables).first())

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}" if self.first_day else ""

    def covers(self, timestamp_col: str) -> str:
        """Return a SQL predicate that checks whether a timestamp is within the date range."""
        if not self.first_day:
            return "false"
        end = f"{start_of(self.last_day)} + INTERVAL 86399.999999 SECONDS"
        return f"({timestamp_col} >= {start_of(self.first_day)} AND {timestamp_col} <= {end})"

    @property
    def days(self) -> str:
        """SQL array expression containing every date in the range."""
        return (
            f"sequence(date({literal(self.first_day)}), date({literal(self.last_day)}))"
        )


DEFAULT_CALENDAR = Calendar()


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, one row per calendar day. Weeks and weekdays follow ISO 8601."""
    return _build_date_dimension(spark.range(1, numPartitions=1), calendar.days)


def build_observed_calendar(*tables: DataFrame) -> DataFrame:
    """Build :func:`dim_date` for full years spanning the earliest to the latest ``created_at``."""
    return _build_date_dimension(
        _get_year_bounds(tables), "sequence(first_day, last_day)"
    )


def time_spine(dim_date: DataFrame) -> DataFrame:
    """Return the UTC midnight timestamp of each calendar day, for joins on timestamps."""
    return dim_date.select(
        *columns(date_day="timestamp_seconds(unix_date(date_day) * 86400L)")
    )


def _get_year_bounds(tables: Iterable[DataFrame]) -> DataFrame:
    dates_df = union_all(
        table.select(*columns(day=utc_day("created_at"))) for table in tables
    )
    return dates_df.agg(
        *columns(
            first_day="trunc(min(day), 'year')",
            last_day="make_date(year(max(day)), 12, 31)",
        )
    )


def _build_date_dimension(base_df: DataFrame, dates_expr: str) -> DataFrame:
    return base_df.selectExpr(f"explode({dates_expr}) AS day").select(
        *columns(
            date_key=date_key("day"),
            date_day="day",
            year="bigint(year(day))",
            quarter="bigint(quarter(day))",
            month="bigint(month(day))",
            month_name="date_format(day, 'MMMM')",
            month_start_date=period_start("day", "month"),
            year_month="date_format(day, 'yyyy-MM')",
            week_of_year="bigint(weekofyear(day))",
            week_start_date=period_start("day", "week"),
            day_of_month="bigint(dayofmonth(day))",
            day_of_week="weekday(day) + 1L",
            day_name="date_format(day, 'EEEE')",
            is_weekend="day_of_week >= 6",
            is_month_end="day = last_day(day)",
        )
    )
