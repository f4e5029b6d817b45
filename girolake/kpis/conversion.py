"""Conversion KPIs: payment failures, the conversion funnel and drops in success rate."""

from datetime import timedelta

from pyspark.sql import DataFrame

from girolake.functions import (
    classify,
    columns,
    one_of,
    ratio,
    strip,
    total_or_zero,
    utc_month,
)
from girolake.functions.text import UNKNOWN
from girolake.models import attributes, codes
from girolake.operators.windows import Running, with_running_aggregates_by_key


def compute_failure_mix(stg_payments: DataFrame) -> DataFrame:
    """Compute the monthly count, amount and share of failed payments by failure category."""
    monthly_failures = (
        stg_payments.filter("status = 'FAILED'")
        .groupBy(
            *columns(
                month=utc_month("created_at"),
                failure_category=attributes.failure_category("status", "status_detail"),
            )
        )
        .agg(
            *columns(failed_payments="count(*)", amount_usd=total_or_zero("amount_usd"))
        )
    )
    monthly_total = "sum(failed_payments) OVER (PARTITION BY month)"
    return monthly_failures.select(
        *columns(
            "*",
            failure_share=ratio("failed_payments", monthly_total),
            is_recoverable=one_of("failure_category", codes.RECOVERABLE_FAILURES),
        )
    )


def compute_failure_recovery(
    stg_payments: DataFrame,
    sized_by: DataFrame | None = None,
    recovery_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the failures recovered within ``recovery_window``, by category and payment method.

    Each failure is matched to its sender's earliest strictly later success. A running minimum in
    descending time order finds that payment without a self-join.
    """
    is_successful = "status = 'SUCCESSFUL'"
    is_recovery_candidate = (
        f"{is_successful} AND user_id IS NOT NULL AND created_at IS NOT NULL"
    )
    payments = stg_payments.filter(
        f"status = 'FAILED' OR {is_recovery_candidate}"
    ).select(
        *columns(
            "payment_id",
            "user_id",
            "status",
            "amount_usd",
            at="unix_micros(created_at)",
        ),
        *columns(
            payment_method=attributes.PAYMENT_METHOD,
            failure_category=attributes.failure_category("status", "status_detail"),
        ),
    )
    success_struct = (
        f"if({is_successful}, struct(at, payment_id, payment_method), NULL)"
    )
    # Sort failures first on ties so that they do not match successes with the same timestamp.
    newest_first = ["-at", is_successful, "payment_id"]
    with_next_success = with_running_aggregates_by_key(
        payments,
        "user_id",
        newest_first,
        {"next": Running("min", success_struct)},
        sized_by,
    )
    is_recovered = f"next.at - at <= {recovery_window // timedelta(microseconds=1)}"
    is_recovered_by_other_method = (
        f"{is_recovered} AND next.payment_method != payment_method"
    )
    return (
        with_next_success.filter("status = 'FAILED'")
        .groupBy("failure_category", "payment_method")
        .agg(
            *columns(
                failed_count="count(*)",
                recovered_count=f"count_if({is_recovered})",
                other_method_count=f"count_if({is_recovered_by_other_method})",
                recovery_rate=ratio("recovered_count", "failed_count"),
                unrecovered_amount_usd=total_or_zero(
                    f"if({is_recovered}, NULL, amount_usd)"
                ),
            )
        )
    )


def compute_conversion_funnel(
    stg_payments: DataFrame, trf_transfers: DataFrame
) -> DataFrame:
    """Count the payments that were charged, issued a receipt and paid out, by month and method.

    A payment counts toward a funnel stage only if it passed all earlier stages.
    """
    payouts = trf_transfers.select(
        *columns("payment_id", "payout_status_group", issued="true")
    )
    is_charged = "status IN ('SUCCESSFUL', 'REFUNDED')"
    stages = {
        "authorized": is_charged,
        "receipt": f"{is_charged} AND issued",
        "completed": f"{is_charged} AND payout_status_group = 'COMPLETED'",
    }
    return (
        stg_payments.join(payouts, "payment_id", "left")
        .groupBy(
            *columns(
                month=utc_month("created_at"), payment_method=attributes.PAYMENT_METHOD
            )
        )
        .agg(
            *columns(
                created_count="count(*)",
                **{
                    f"{name}_count": f"count_if({condition})"
                    for name, condition in stages.items()
                },
                **{
                    f"{name}_share": ratio(f"{name}_count", "count(*)")
                    for name in stages
                },
            )
        )
    )


def compute_success_by_state(stg_payments: DataFrame) -> DataFrame:
    """Compute success and fraud rates by the sender's US state, for methods that report one.

    State names and forms such as US-TX are normalized to the postal code. Other locations map to
    NOT_A_STATE, and missing values to UNKNOWN.
    """
    aliases = {
        code: (code, f"US-{code}", name.upper())
        for code, name in codes.US_STATES.items()
    }
    reported_state = f"coalesce({strip('request_state_code')}, '')"
    normalized_state = classify("place", {UNKNOWN: ("",), **aliases}, "NOT_A_STATE")
    return (
        stg_payments.filter(one_of("payment_method", codes.METHODS_WITH_REQUEST_STATE))
        .select(*columns("*", place=reported_state, request_state=normalized_state))
        .groupBy("request_state", "payment_method")
        .agg(
            *columns(
                payments_count="count(*)",
                successful_count="count_if(status = 'SUCCESSFUL')",
                fraud_failed_count=f"count_if({attributes.has_failure_category('FRAUD_RISK')})",
                success_rate=ratio("successful_count", "payments_count"),
                fraud_failure_rate=ratio("fraud_failed_count", "payments_count"),
            )
        )
    )


def detect_daily_rate_drops(
    mart_payment_conversion: DataFrame,
    mart_payout_performance: DataFrame,
    baseline_days: int = 28,
    z_score_threshold: float = 3.0,
) -> DataFrame:
    """Compare each payment method's and provider's daily success rate to a rolling baseline.

    The baseline uses Laplace smoothing (one extra success and one extra failure), so it is never
    exactly 0 or 1 and the standard error is nonzero even without past failures.
    """
    methods = mart_payment_conversion.select(
        *columns(subject_type="'method'", subject="payment_method"),
        *columns("date_day", trials="payments_count", successes="successful_count"),
    )
    providers = (
        mart_payout_performance.groupBy(*columns("date_day", subject="provider"))
        .agg(*columns(trials="sum(attempts_count)", successes="sum(completed_count)"))
        .select(*columns("*", subject_type="'provider'"))
    )
    window = (
        "OVER (PARTITION BY subject_type, subject ORDER BY unix_date(date_day)"
        f" RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"
    )
    rates = methods.unionByName(providers).select(
        *columns(
            "*",
            rate=ratio("successes", "trials"),
            baseline_rate=ratio(
                f"sum(successes) {window} + 1", f"sum(trials) {window} + 2"
            ),
        )
    )
    standard_error = "sqrt(baseline_rate * (1 - baseline_rate) / trials)"
    return rates.select(
        *columns(
            "*",
            z_score=ratio("rate - baseline_rate", standard_error),
            is_drop=f"(round(z_score, 6) < {-z_score_threshold:f}) IS TRUE",
        )
    )
