"""Data reliability KPIs: source freshness and unreconciled amounts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from girolake.functions import (
    columns,
    literal,
    month_before,
    ratio,
    total_or_zero,
    utc_day,
)
from girolake.operators.reshape import union_all


def compute_freshness(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Compute the age of each table's latest record on the ``as_of`` date."""

    def compute_table_freshness(name: str, df: DataFrame) -> DataFrame:
        daily = df.groupBy(*columns(day=utc_day("created_at"))).agg(
            *columns(records="count(*)", latest="max(created_at)")
        )
        return daily.agg(
            *columns(
                table_name=literal(name),
                latest_created_at="max(latest)",
                age_days=f"bigint(datediff({literal(as_of)}, max(day)))",
                records_on_latest_day="coalesce(max_by(records, day), 0)",
                undated_records="coalesce(sum(if(day IS NULL, records, 0)), 0)",
            )
        )

    return union_all(compute_table_freshness(name, df) for name, df in tables.items())


def compute_unreconciled_trend(mart_data_quality: DataFrame) -> DataFrame:
    """Compute monthly unreconciled amounts per check, ranking the largest first for review."""
    monthly = (
        mart_data_quality.filter("month IS NOT NULL AND population != 'DISBURSEMENTS'")
        .groupBy("month", "check_name")
        .agg(
            *columns(
                affected_records="sum(affected_records)",
                abs_diff_usd=total_or_zero("abs_diff_usd"),
            )
        )
    )
    previous_diff = (
        f"coalesce({month_before('abs_diff_usd', 'month', 'check_name')}, 0)"
    )
    return monthly.select(*columns("*", previous_abs_diff_usd=previous_diff)).select(
        *columns(
            "*",
            change_usd="abs_diff_usd - previous_abs_diff_usd",
            change_rate=ratio(
                "abs_diff_usd - previous_abs_diff_usd", "previous_abs_diff_usd"
            ),
            review_rank="bigint(rank() OVER (PARTITION BY check_name ORDER BY abs_diff_usd DESC))",
        )
    )
