"""Sender KPIs: activity, retention, churn and lifetime value.

The daily sender mart has at most one row per sender and calendar day, so window partitions by
sender stay small even for the largest account.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from girolake.functions import columns, period_start, ratio, total_or_zero, utc_month
from girolake.functions.sketches import estimate_distinct_count, distinct_sketch
from girolake.kpis.revenue import net_revenue_expr
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.models import attributes
from girolake.operators.reshape import fill_missing_days
from girolake.operators.windows import (
    GROUP_SIZE,
    ROW_NUMBER,
    WindowFrame,
    Running,
    with_running_aggregates_by_range,
)

_MONTH = period_start("date_day", "month")
_SENDER_WINDOW = "OVER (PARTITION BY user_id ORDER BY date_day)"


def compute_rolling_active_senders(mart_user_daily: DataFrame) -> DataFrame:
    """Count daily active senders and estimate the trailing 7-day and 30-day distinct counts.

    Builds one HyperLogLog sketch per day and merges the sketches, which avoids exploding each
    sender row into the 30 windows that contain it.
    """
    daily = mart_user_daily.groupBy("date_day").agg(
        *columns(
            transfers="sum(transfers_count)",
            senders="count(*)",
            sketch=distinct_sketch("user_id"),
        )
    )

    def rolling_senders_expr(days: int) -> str:
        window_spec = (
            f"ORDER BY date_day ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        )
        return estimate_distinct_count(f"hll_union_agg(sketch) OVER ({window_spec})")

    return fill_missing_days(daily).select(
        *columns(
            "date_day",
            transfers_count="coalesce(transfers, 0)",
            senders_1d="coalesce(senders, 0)",
            senders_7d=rolling_senders_expr(7),
            senders_30d=rolling_senders_expr(30),
        )
    )


def compare_new_and_returning(mart_user_daily: DataFrame) -> DataFrame:
    """Compare monthly volume, promotions and disputes on senders' first day versus later days."""
    monthly_totals = mart_user_daily.groupBy(
        *columns(
            month=_MONTH, sender_type="if(is_first_payment_day, 'NEW', 'RETURNING')"
        )
    ).agg(
        *columns(
            senders="count(DISTINCT user_id)",
            transfers_count="sum(transfers_count)",
            tpv_usd=total_or_zero("tpv_usd"),
            promotion_cost_usd=total_or_zero("promotion_cost_usd"),
            disputed_count="sum(disputed_count)",
        )
    )
    return monthly_totals.select(
        *columns(
            "*",
            avg_ticket_usd=ratio("tpv_usd", "transfers_count"),
            dispute_rate=ratio("disputed_count", "transfers_count"),
            tpv_share=ratio("tpv_usd", "sum(tpv_usd) OVER (PARTITION BY month)"),
        )
    )


def compute_time_to_second_active_day(mart_user_daily: DataFrame) -> DataFrame:
    """Return each sender's first two active days; the second is null if they never returned."""
    return (
        mart_user_daily.select(
            *columns(
                "*",
                nth=f"row_number() {_SENDER_WINDOW}",
                next_day=f"lead(date_day) {_SENDER_WINDOW}",
            )
        )
        .filter("nth = 1")
        .select(
            *columns(
                "user_id",
                "cohort_month",
                first_active_day="date_day",
                second_active_day="next_day",
                days_to_second="bigint(datediff(next_day, date_day))",
            )
        )
    )


def compute_purchase_frequency(mart_user_daily: DataFrame) -> DataFrame:
    """Compute the monthly distribution of senders by number of active days."""
    histogram = (
        mart_user_daily.groupBy(*columns("user_id", month=_MONTH))
        .agg(
            *columns(
                active_days="count(*)",
                sent="sum(transfers_count)",
                volume="sum(tpv_usd)",
            )
        )
        .groupBy("month", "active_days")
        .agg(
            *columns(
                senders="count(*)", sent="sum(sent)", volume=total_or_zero("volume")
            )
        )
    )
    return histogram.select(
        *columns(
            "month",
            "active_days",
            "senders",
            sender_share=ratio("senders", "sum(senders) OVER (PARTITION BY month)"),
            transfers_count="sent",
            tpv_usd="volume",
        )
    )


def find_multi_corridor_or_method_senders(sender_transfers: DataFrame) -> DataFrame:
    """Find senders who used multiple corridors or payment methods, and flag same-day use."""

    def dense_rank_expr(order_by: str, partition_by: str) -> str:
        return f"bigint(dense_rank() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))"

    rank_exprs = {
        "corridors_used": dense_rank_expr("corridor", "user_id"),
        "payment_methods_used": dense_rank_expr("method", "user_id"),
        "max_daily_corridors": dense_rank_expr("corridor", "user_id, date_day"),
        "max_daily_methods": dense_rank_expr("method", "user_id, date_day"),
    }
    return (
        sender_transfers.select("user_id", "date_day", "corridor", "method")
        .distinct()
        .select(*columns("user_id", **rank_exprs))
        .groupBy("user_id")
        .agg(*columns(**{name: f"max({name})" for name in rank_exprs}))
        .filter("corridors_used > 1 OR payment_methods_used > 1")
        .select(
            *columns(
                "*",
                is_same_day_multi="max_daily_corridors > 1 OR max_daily_methods > 1",
            )
        )
    )


def get_top_senders_by_volume(
    dim_user: DataFrame, share: Decimal = Decimal("0.5")
) -> DataFrame:
    """Return the smallest set of senders that accounts for ``share`` of total lifetime volume."""
    senders = dim_user.filter("user_id IS NOT NULL AND lifetime_tpv_usd > 0")
    ranked = with_running_aggregates_by_range(
        senders.select("user_id", "lifetime_tpv_usd"),
        order=["-lifetime_tpv_usd", "user_id"],
        aggregates={
            "tpv_rank": ROW_NUMBER,
            "all_senders": GROUP_SIZE,
            "cumulative_tpv_usd": Running("sum", "lifetime_tpv_usd"),
            "all_volume": Running("sum", "lifetime_tpv_usd", WindowFrame.ALL),
        },
    )
    numerator, denominator = share.as_integer_ratio()
    within_cutoff = f"(cumulative_tpv_usd - lifetime_tpv_usd) * {denominator} < all_volume * {numerator}"
    return ranked.filter(within_cutoff).select(
        *columns(
            "user_id",
            "tpv_rank",
            "lifetime_tpv_usd",
            "cumulative_tpv_usd",
            cumulative_share=ratio("cumulative_tpv_usd", "all_volume"),
            sender_share=ratio("tpv_rank", "all_senders"),
        )
    )


def compute_lifetime_value(
    mart_user_cohorts: DataFrame, transfers: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Compute each cohort's cumulative net revenue per acquired sender, including churned ones."""
    revenue = (
        transfers.filter("payment_status = 'SUCCESSFUL'")
        .groupBy(*columns("user_id", activity_month=utc_month("payment_created_at")))
        .agg(*columns(revenue=net_revenue_expr("fee_usd", "promotion_amount_usd")))
        .join(dim_user, "user_id")
        .groupBy("cohort_month", "activity_month")
        .agg(*columns(revenue="sum(revenue)"))
    )
    cumulative_revenue = "sum(coalesce(revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY activity_month)"
    return (
        mart_user_cohorts.filter("activity_month IS NOT NULL")
        .join(revenue, ["cohort_month", "activity_month"], "left")
        .select(
            *columns(
                "cohort_month",
                "activity_month",
                "months_since_cohort",
                "cohort_users",
                net_revenue_usd="coalesce(revenue, 0)",
                cumulative_net_revenue_usd=cumulative_revenue,
                clv_usd=ratio(cumulative_revenue, "cohort_users"),
            )
        )
    )


def find_inactivity_periods(
    mart_user_daily: DataFrame, inactive_days: int = 60
) -> DataFrame:
    """Find each sender's activity gaps longer than ``inactive_days``, including ongoing gaps.

    Ongoing gaps are measured up to the latest active day across all senders.
    """
    gaps = checkpoint_to_parquet(
        mart_user_daily.select(
            *columns(
                "user_id",
                last_active_day="date_day",
                returned_day=f"lead(date_day) {_SENDER_WINDOW}",
                tpv_before_usd=f"sum(coalesce(tpv_usd, 0)) {_SENDER_WINDOW}",
            )
        ).filter(
            f"(datediff(returned_day, last_active_day) > {inactive_days:d}) IS NOT FALSE"
        )
    )
    as_of_day = gaps.agg(*columns("max(last_active_day)")).scalar()
    return (
        gaps.withColumn("as_of_day", as_of_day)
        .select(
            *columns(
                "user_id",
                "last_active_day",
                "returned_day",
                gap_days="bigint(datediff(coalesce(returned_day, as_of_day), last_active_day))",
                is_reactivated="returned_day IS NOT NULL",
            ),
            "tpv_before_usd",
        )
        .filter(f"gap_days > {inactive_days:d}")
    )


def compute_retention_by_first_corridor(trf_transfers: DataFrame) -> DataFrame:
    """Compute new senders' next-month retention and first-transfer duration by first corridor."""
    first_transfer_expr = (
        "min(struct(payment_created_at, payment_id, minutes_to_complete,"
        f" {attributes.CORRIDOR_NAME} AS corridor_name))"
    )
    sender_month_window = "OVER (PARTITION BY user_id ORDER BY month)"
    return (
        trf_transfers.filter("payment_status = 'SUCCESSFUL'")
        .filter("user_id IS NOT NULL AND payment_created_at IS NOT NULL")
        .groupBy(*columns("user_id", month=utc_month("payment_created_at")))
        .agg(*columns(transfer=first_transfer_expr))
        .select(
            *columns(
                "*",
                nth=f"row_number() {sender_month_window}",
                is_retained=f"lead(month) {sender_month_window} = add_months(month, 1)",
            )
        )
        .filter("nth = 1")
        .groupBy(*columns(first_month="month", corridor_name="transfer.corridor_name"))
        .agg(
            *columns(
                new_senders="count(*)",
                avg_first_minutes="avg(transfer.minutes_to_complete)",
                retained_senders="count_if(is_retained)",
                retention_rate=ratio("retained_senders", "new_senders"),
            )
        )
    )
