"""Revenue and volume KPIs: growth, concentration, seasonality and segment profitability."""

from pyspark.sql import DataFrame

from girolake.functions import (
    columns,
    month_before,
    period_start,
    ratio,
    total,
    total_or_zero,
    utc_day,
)
from girolake.models import attributes
from girolake.models.calendar import Calendar
from girolake.operators.reshape import explode_groupings, fill_missing_days

_MONTH = period_start("date_day", "month")


def net_revenue_expr(fees: str, promotions: str) -> str:
    """Build an aggregate expression for fees minus promotions, treating nulls as 0."""
    return f"{total_or_zero(fees)} - {total_or_zero(promotions)}"


def compute_volume_growth(transfers: DataFrame) -> DataFrame:
    """Compare weekly, monthly and yearly transfers and volume to the previous calendar period."""
    daily = (
        transfers.filter(
            "payment_status = 'SUCCESSFUL' AND payment_created_at IS NOT NULL"
        )
        .groupBy(*columns(day=utc_day("payment_created_at")))
        .agg(*columns(transfers="count(*)", volume="sum(payment_amount_usd)"))
    )
    grains = {grain: period_start("day", grain) for grain in ("week", "month", "year")}
    periods = (
        explode_groupings(daily, "grain", "period_start", grains)
        .groupBy("grain", "period_start")
        .agg(
            *columns(transfers_count="sum(transfers)", tpv_usd=total_or_zero("volume"))
        )
    )
    window = "OVER (PARTITION BY grain ORDER BY period_start)"
    is_consecutive = f"lag(period_start) {window} = trunc(period_start - 1, grain)"
    return periods.select(
        *columns(
            "*",
            previous_transfers_count=f"if({is_consecutive}, lag(transfers_count) {window}, NULL)",
            previous_tpv_usd=f"if({is_consecutive}, lag(tpv_usd) {window}, NULL)",
        )
    ).select(
        *columns(
            "*",
            transfers_growth=ratio(
                "transfers_count - previous_transfers_count", "previous_transfers_count"
            ),
            tpv_growth=ratio("tpv_usd - previous_tpv_usd", "previous_tpv_usd"),
        )
    )


def compute_cumulative_volume(
    mart_finance_daily: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute daily, month-to-date and cumulative volume by country for every calendar day."""
    daily = mart_finance_daily.groupBy("country_name", "date_day").agg(
        *columns(volume="sum(tpv_usd)")
    )
    gap_filled = fill_missing_days(
        daily, ["country_name"], calendar.first_day, calendar.last_day
    ).select(*columns("date_day", "country_name", tpv_usd="coalesce(volume, 0)"))

    def running_total_expr(partition_by: str) -> str:
        return f"sum(tpv_usd) OVER (PARTITION BY {partition_by} ORDER BY date_day)"

    return gap_filled.select(
        *columns(
            "*",
            month_to_date_tpv_usd=running_total_expr(f"country_name, {_MONTH}"),
            cumulative_tpv_usd=running_total_expr("country_name"),
        )
    )


def compute_volume_shares(mart_finance_daily: DataFrame) -> DataFrame:
    """Compute each corridor's and each payment method's share of monthly volume."""
    dimensions = {"corridor": "corridor_name", "method": "payment_method"}
    return (
        explode_groupings(mart_finance_daily, "dimension", "member", dimensions)
        .groupBy(*columns(month=_MONTH), "dimension", "member")
        .agg(
            *columns(
                transfers_count="sum(transfers_count)", tpv_usd=total_or_zero("tpv_usd")
            )
        )
        .select(
            *columns(
                "*", month_tpv_usd="sum(tpv_usd) OVER (PARTITION BY month, dimension)"
            )
        )
        .select(*columns("*", tpv_share=ratio("tpv_usd", "month_tpv_usd")))
    )


def get_top_corridors(mart_finance_daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top corridors by net revenue. Null corridors count only toward the total."""
    corridors = mart_finance_daily.groupBy("corridor_name").agg(
        *columns(
            tpv_usd=total_or_zero("tpv_usd"),
            net_revenue_usd=net_revenue_expr("fee_revenue_usd", "promotion_cost_usd"),
        )
    )
    rank_window = (
        "OVER (ORDER BY corridor_name IS NULL, net_revenue_usd DESC, corridor_name)"
    )
    total_revenue = "sum(net_revenue_usd) OVER ()"
    return corridors.select(
        *columns("corridor_name", revenue_rank=f"bigint(row_number() {rank_window})"),
        *columns(
            "tpv_usd",
            "net_revenue_usd",
            revenue_share=ratio("net_revenue_usd", total_revenue),
            cumulative_share=ratio(
                f"sum(net_revenue_usd) {rank_window}", total_revenue
            ),
        ),
    ).filter(f"corridor_name IS NOT NULL AND revenue_rank <= {top_n:d}")


def compute_seasonality(mart_finance_daily: DataFrame) -> DataFrame:
    """Compare mean daily volume by weekday, day of the month and month to the overall mean."""
    daily = mart_finance_daily.groupBy("date_day").agg(*columns(volume="sum(tpv_usd)"))
    cycles = {
        "day_of_week": "weekday(date_day) + 1L",
        "day_of_month": "bigint(dayofmonth(date_day))",
        "month": "bigint(month(date_day))",
    }
    seasonal_volume = (
        explode_groupings(
            fill_missing_days(daily), "cycle_name", "cycle_position", cycles
        )
        .groupBy("cycle_name", "cycle_position")
        .agg(
            *columns(
                days_count="count(*)",
                tpv_usd=total_or_zero("volume"),
                avg_daily_tpv_usd=ratio("tpv_usd", "days_count"),
            )
        )
    )
    cycle_window = "OVER (PARTITION BY cycle_name)"
    overall_mean = ratio(
        f"sum(tpv_usd) {cycle_window}", f"sum(days_count) {cycle_window}"
    )
    return seasonal_volume.select(
        *columns("*", seasonal_index=ratio("avg_daily_tpv_usd", overall_mean))
    )


def decompose_revenue_growth(mart_user_daily: DataFrame) -> DataFrame:
    """Decompose the monthly net revenue change into sender count and revenue per sender effects."""
    monthly = mart_user_daily.groupBy(*columns(month=_MONTH)).agg(
        *columns(
            active_senders="count(DISTINCT user_id)",
            net_revenue_usd=net_revenue_expr("fee_revenue_usd", "promotion_cost_usd"),
            revenue_per_sender_usd=ratio("net_revenue_usd", "active_senders"),
        )
    )

    def mom_change_expr(column: str) -> str:
        return f"({column} - {month_before(column, 'month')})"

    previous_revenue_per_sender = month_before("revenue_per_sender_usd", "month")
    return monthly.select(
        *columns(
            "*",
            revenue_change_usd=mom_change_expr("net_revenue_usd"),
            sender_effect_usd=f"{mom_change_expr('active_senders')} * {previous_revenue_per_sender}",
            intensity_effect_usd=f"{mom_change_expr('revenue_per_sender_usd')} * active_senders",
        )
    )


def compute_segment_profitability(
    transfers: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Compute net revenue and disputes by cohort, payment method and corridor; rank by revenue."""
    per_sender = (
        transfers.filter("payment_status = 'SUCCESSFUL'")
        .groupBy(
            *columns(
                "user_id",
                payment_method=attributes.PAYMENT_METHOD,
                corridor_name=attributes.CORRIDOR_NAME,
            )
        )
        .agg(
            *columns(
                transfers="count(*)",
                volume="sum(payment_amount_usd)",
                revenue=net_revenue_expr("fee_usd", "promotion_amount_usd"),
                disputes="count_if(has_dispute_chargeback)",
            )
        )
    )
    segments = (
        per_sender.join(dim_user, "user_id")
        .groupBy("cohort_month", "payment_method", "corridor_name")
        .agg(
            *columns(
                senders="count(*)",
                transfers_count="sum(transfers)",
                tpv_usd=total_or_zero("volume"),
                net_revenue_usd="sum(revenue)",
                net_take_rate=ratio("net_revenue_usd", "tpv_usd"),
                disputed_count="sum(disputes)",
                dispute_rate=ratio("disputed_count", "transfers_count"),
            )
        )
    )
    rank = "bigint(rank() OVER (ORDER BY net_revenue_usd DESC))"
    return segments.select(*columns("*", revenue_rank=rank))


def compute_weighted_exchange_rates(transfers: DataFrame) -> DataFrame:
    """Compute the USD-weighted average exchange rate by corridor and date of the last receipt.

    The weight is principal plus promotion. Transfers without a positive amount and rate are counted
    but excluded from the rate metrics. The previous rate is the corridor's last non-null rate on an
    earlier day.
    """
    amount_usd = "amount_charged_usd + promotion_amount_usd"
    is_valid_conversion = f"{amount_usd} > 0 AND exchange_rate > 0"
    weight, rate = (
        f"if({is_valid_conversion}, {value}, NULL)"
        for value in (amount_usd, "exchange_rate")
    )
    daily = (
        transfers.filter(
            "payment_status = 'SUCCESSFUL' AND receipt_created_at IS NOT NULL"
        )
        .groupBy(
            *columns(
                date_day=utc_day("receipt_created_at"),
                country_code="destination_country_code",
                currency_code="destination_currency",
            )
        )
        .agg(
            *columns(
                transfers_count="count(*)",
                destination_amount_local=total("destination_amount_local"),
                rated_count=f"count({rate})",
                converted_usd=total_or_zero(weight),
                avg_rate=ratio(f"sum({weight} * {rate})", "converted_usd"),
                min_rate=f"min({rate})",
                max_rate=f"max({rate})",
            )
        )
    )
    corridor_window = (
        "OVER (PARTITION BY country_code, currency_code ORDER BY date_day)"
    )
    previous_rate = f"lag(avg_rate) IGNORE NULLS {corridor_window}"
    with_previous_rate = daily.select(*columns("*", previous_rate=previous_rate))
    return with_previous_rate.select(
        *columns("*", rate_ratio=ratio("avg_rate", "previous_rate"))
    )
