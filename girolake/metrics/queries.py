"""Predefined metric queries over a directory of raw extracts or a materialized warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns, one_of
from girolake.functions.dates import GRAINS
from girolake.metrics.evaluation import (
    query_metrics,
    query_metrics_by_level,
    validate_metrics,
)
from girolake.operators.reshape import explode_groupings
from girolake.warehouse import Warehouse

_MARGIN_METRICS = (
    "fee_revenue_usd",
    "promotion_cost_usd",
    "net_revenue_usd",
    "take_rate",
    "net_take_rate",
    "promotion_intensity",
)


def volume_by_month_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and take rate per month and destination country."""
    return query_metrics(
        Warehouse.open(spark, data_dir),
        metrics=["tpv_usd", "take_rate"],
        group_by=["metric_time__month", "corridor__country_name"],
    )


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and volume metrics per day, week, month, quarter and year."""
    volume_metrics = ("transfers_count", "active_senders", "tpv_usd", "principal_usd")
    return query_metrics_by_level(
        Warehouse.open(spark, data_dir),
        metrics=[
            *volume_metrics,
            *_MARGIN_METRICS,
            "avg_ticket_usd",
            "net_revenue_per_sender_usd",
        ],
        label="grain",
        member="period_start",
        levels={grain: f"metric_time__{grain}" for grain in GRAINS},
    )


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subregions, countries and corridors by volume, with their revenue and promotion cost."""
    geo_df = query_metrics_by_level(
        Warehouse.open(spark, data_dir),
        metrics=["tpv_usd", *_MARGIN_METRICS],
        label="geo_level",
        member="member",
        levels={
            "subregion": "corridor__subregion",
            "country": "corridor__country_name",
            "corridor": "corridor__corridor_name",
        },
    )
    rank = "row_number() OVER (PARTITION BY geo_level ORDER BY tpv_usd DESC, member NULLS LAST)"
    return geo_df.select(
        *columns("geo_level", "member", tpv_rank=f"bigint({rank})"),
        *columns("tpv_usd", *_MARGIN_METRICS),
    )


def payments_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion and risk metrics per payment method."""
    metrics = [
        "payments_count",
        "successful_payments",
        "failed_payments",
        "refunded_payments",
        "refunded_or_successful_payments",
        "disputed_payments",
        "recoverable_failed_payments",
        "fraud_failed_payments",
        "attempted_amount_usd",
        "successful_amount_usd",
        "disputed_amount_usd",
        "failed_amount_usd",
        "success_rate",
        "refund_rate",
        "recoverable_failure_share",
        "dispute_rate",
        "disputed_share_of_tpv",
        "fraud_failure_rate",
    ]
    return _query_metrics_by(
        spark, data_dir, metrics, payment_method="payment_method__method"
    )


def payouts_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout metrics per provider, for comparing failure rates and latency."""
    metrics = [
        "payout_attempts",
        "completed_attempts",
        "failed_attempts",
        "stuck_attempts",
        "retry_attempts",
        "completion_rate",
        "payout_failure_rate",
        "stuck_rate",
        "retry_rate",
        "minutes_completed_count",
        "minutes_completed_sum",
        "avg_minutes_to_complete",
        "median_minutes_to_complete",
    ]
    return _query_metrics_by(
        spark, data_dir, metrics, provider="payout_provider__provider"
    )


def failures_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payout failures per paying institution, a grain that no mart covers."""
    metrics = ["payout_attempts", "failed_attempts", "payout_failure_rate"]
    return _query_metrics_by(
        spark, data_dir, metrics, payer_name="payout_provider__payer_name"
    )


def delivery_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment-to-delivery time and retry metrics per destination country."""
    metrics = [
        "transfers_count",
        "retried_transfers",
        "transfer_retry_rate",
        "completed_payout_transfers",
        "minutes_to_complete_sum",
        "avg_minutes_payment_to_payout",
    ]
    return _query_metrics_by(
        spark, data_dir, metrics, country_name="corridor__country_name"
    )


def senders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, active, returning and repeat sender metrics per month."""
    metrics = [
        "transfers_count",
        "active_senders",
        "new_senders",
        "repeat_senders",
        "returning_senders",
        "repeat_rate",
        "transfers_per_sender",
    ]
    return _query_metrics_by(spark, data_dir, metrics, month="metric_time__month")


def cohort_repeat_and_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat sender and dispute metrics per acquisition cohort."""
    sender_metrics = ["new_senders", "repeat_senders"]
    payment_metrics = ["successful_payments", "disputed_payments"]
    metrics = [*sender_metrics, "repeat_rate", *payment_metrics, "dispute_rate"]
    cohorts_df = _query_metrics_by(
        spark, data_dir, metrics, cohort_month="user__cohort_month__month"
    )
    return cohorts_df.fillna(0, sender_metrics + payment_metrics)


def _query_metrics_by(
    spark: SparkSession, data_dir: str, metrics: Sequence[str], **dimensions: str
) -> DataFrame:
    """Query metrics grouped by ``dimensions``, using each keyword as the column alias."""
    result = query_metrics(
        Warehouse.open(spark, data_dir), metrics, list(dimensions.values())
    )
    return result.toDF(*dimensions, *metrics)
