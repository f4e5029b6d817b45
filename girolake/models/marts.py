"""Reporting marts for finance, conversion, payouts, senders, risk and data quality.

Marts group by the short source codes and add names and categories to the small aggregated result,
avoiding joins to code dimensions. Daily marts cover the reporting calendar; monthly marts cover
the full history and keep undated records under a null month. The sender dimension grows with the
data, so it is never broadcast, regardless of its compressed file size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from girolake.functions import (
    columns,
    natural_key,
    one_of,
    ratio,
    total,
    total_where,
    utc_day,
    utc_month,
)
from girolake.models import attributes, codes
from girolake.models.calendar import Calendar
from girolake.operators.reshape import union_all

_CORRIDOR_LABELS = {
    "corridor_name": attributes.CORRIDOR_NAME,
    "country_code": "destination_country_code",
    "country_name": attributes.COUNTRY_NAME,
    "currency_code": "destination_currency",
}


def counts_as_revenue(calendar: Calendar) -> str:
    """Return the SQL predicate that selects transfers for the daily finance metrics."""
    return f"payment_status = 'SUCCESSFUL' AND {calendar.covers('payment_created_at')}"


def mart_finance_daily(reconciled_payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate volume, fees, promotions and take rate by day, corridor and payment method."""
    totals_df = (
        reconciled_payments.filter(counts_as_revenue(calendar))
        .groupBy(
            *columns(
                *attributes.CORRIDOR_CODES,
                date_day=utc_day("payment_created_at"),
                payment_method=attributes.PAYMENT_METHOD,
            )
        )
        .agg(
            *columns(
                transfers_count="count(*)",
                active_senders="count(DISTINCT user_id)",
                tpv_usd=total("payment_amount_usd"),
                principal_usd=total("amount_charged_usd"),
                fee_revenue_usd=total("fee_usd"),
                promotion_cost_usd=total("promotion_amount_usd"),
            )
        )
    )
    return totals_df.select(
        *columns("date_day", **_CORRIDOR_LABELS),
        *columns(
            "payment_method", payment_method_category=attributes.PAYMENT_METHOD_CATEGORY
        ),
        *columns(
            "transfers_count",
            "active_senders",
            "tpv_usd",
            "principal_usd",
            "fee_revenue_usd",
            "promotion_cost_usd",
            net_revenue_usd="fee_revenue_usd - promotion_cost_usd",
            take_rate=ratio("fee_revenue_usd", "tpv_usd"),
            avg_ticket_usd=ratio("tpv_usd", "transfers_count"),
        ),
    )


def mart_payment_conversion(stg_payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate successes, refunds and categorized failures by day and payment method.

    The refund rate's denominator is all payment attempts, whereas :func:`mart_risk` uses only
    successful and refunded payments.
    """
    causes = {
        name.lower(): [name]
        for name in codes.FAILURE_CATEGORIES
        if name != "UNKNOWN_REASON"
    }
    causes["other"] = ["UNKNOWN_REASON", "OTHER"]
    failure_counts = {
        f"failed_{label}_count": f"count_if({one_of('cause', categories)})"
        for label, categories in causes.items()
    }
    return (
        stg_payments.filter(calendar.covers("created_at"))
        .select(
            *columns("*", cause=attributes.failure_category("status", "status_detail"))
        )
        .groupBy(
            *columns(
                date_day=utc_day("created_at"), payment_method=attributes.PAYMENT_METHOD
            )
        )
        .agg(
            *columns(
                payments_count="count(*)",
                successful_count="count_if(status = 'SUCCESSFUL')",
                failed_count="count_if(status = 'FAILED')",
                refunded_count="count_if(status = 'REFUNDED')",
                success_rate=ratio("successful_count", "payments_count"),
                refund_rate=ratio("refunded_count", "payments_count"),
                attempted_amount_usd=total("amount_usd"),
                successful_amount_usd=total_where(
                    "status = 'SUCCESSFUL'", "amount_usd"
                ),
                **failure_counts,
            )
        )
        .select(
            *columns("date_day", "payment_method"),
            *columns(payment_method_category=attributes.PAYMENT_METHOD_CATEGORY),
            *columns("* EXCEPT (date_day, payment_method)"),
        )
    )


def mart_payout_performance(payouts: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate payout attempt outcomes, retries and delivery times by day, provider and corridor.

    Attempts with an unmapped status are excluded from outcome counts. The median is approximate.
    """
    outcome_counts = {
        f"{group.lower()}_count": f"count_if(disbursement_status_group = '{group}')"
        for group in codes.PAYOUT_STATUS_GROUPS
    }
    completion_minutes = "if(is_completed, minutes_since_creation, NULL)"
    agg_exprs = {
        "attempts_count": "count(*)",
        **outcome_counts,
        "completion_rate": ratio("completed_count", "count(*)"),
        "retry_attempts_count": "count_if(attempt_number > 1)",
        "retry_rate": ratio("retry_attempts_count", "count(*)"),
        "avg_minutes_to_complete": f"avg({completion_minutes})",
        "median_minutes_to_complete": f"percentile_approx({completion_minutes}, 0.5)",
    }
    return (
        payouts.filter(calendar.covers("disbursement_created_at"))
        .groupBy(
            *columns(
                *attributes.CORRIDOR_CODES,
                date_day=utc_day("disbursement_created_at"),
                provider=attributes.PROVIDER,
            )
        )
        .agg(*columns(**agg_exprs))
        .select(
            *columns("date_day", "provider", **_CORRIDOR_LABELS), *columns(*agg_exprs)
        )
    )


def mart_user_cohorts(stg_payments: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Compute retention and volume by acquisition cohort and active month.

    Payments are pre-aggregated to one row per sender and month before joining the sender
    dimension, so high-volume accounts do not skew the join.
    """
    members_df = dim_user.filter("cohort_month IS NOT NULL").select(
        "user_id", "cohort_month"
    )
    cohort_sizes_df = members_df.groupBy("cohort_month").agg(
        *columns(cohort_users="count(*)")
    )
    activity_df = (
        stg_payments.filter("status = 'SUCCESSFUL'")
        .groupBy(*columns("user_id", activity_month=utc_month("created_at")))
        .agg(*columns(payments="count(*)", volume="sum(amount_usd)"))
        .join(members_df.hint("merge"), "user_id")
        .groupBy("cohort_month", "activity_month")
        .agg(
            *columns(
                active_users="count(*)",
                payments="sum(payments)",
                volume=total("volume"),
            )
        )
    )
    return activity_df.join(cohort_sizes_df, "cohort_month").select(
        *columns(
            "cohort_month",
            "activity_month",
            months_since_cohort="bigint(months_between(activity_month, cohort_month))",
        ),
        *columns(
            "cohort_users",
            "active_users",
            retention_rate=ratio("active_users", "cohort_users"),
            transfers_count="payments",
            tpv_usd="volume",
            tpv_per_cohort_user_usd=ratio("volume", "cohort_users"),
        ),
    )


def sender_transfers(reconciled_payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the transfers in the daily finance metrics that have a non-null ``user_id``."""
    revenue_df = reconciled_payments.filter(
        f"{counts_as_revenue(calendar)} AND user_id IS NOT NULL"
    )
    return revenue_df.select(
        *columns(
            "*",
            date_day=utc_day("payment_created_at"),
            method=attributes.PAYMENT_METHOD,
            corridor=natural_key(*attributes.CORRIDOR_CODES),
        )
    )


def mart_user_daily(sender_transfers: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Aggregate transfers by sender and active day, with the sender's tenure as of that day."""
    # Use collect_set: the sets are small, and two distinct counts would triple the shuffled rows.
    agg_exprs = {
        "transfers_count": "count(*)",
        "payment_methods_used": "bigint(size(collect_set(method)))",
        "corridors_used": "bigint(size(collect_set(corridor)))",
        "tpv_usd": total("payment_amount_usd"),
        "fee_revenue_usd": total("fee_usd"),
        "promotion_cost_usd": total("promotion_amount_usd"),
        "avg_ticket_usd": ratio("tpv_usd", "transfers_count"),
        "retried_count": "count_if(attempts_count > 1)",
        "disputed_count": "count_if(has_dispute_chargeback)",
    }
    daily_df = sender_transfers.groupBy("user_id", "date_day").agg(
        *columns(**agg_exprs)
    )
    # Every sender is in the dimension, but a left join lets the optimizer eliminate the join
    # when a downstream report uses none of the dimension's columns.
    return daily_df.join(dim_user.hint("merge"), "user_id", "left").select(
        *columns(
            "user_id",
            "date_day",
            "cohort_month",
            days_since_first_payment="bigint(datediff(date_day, first_successful_payment_date))",
            is_first_payment_day="date_day = first_successful_payment_date",
        ),
        *columns(*agg_exprs),
    )


def mart_risk(stg_payments: DataFrame) -> DataFrame:
    """Aggregate disputes, refunds and fraud failures by month and payment method.

    The dispute rate divides disputed payments of any status by successful ones, so it can exceed 1.
    """
    failure_category = attributes.failure_category("status", "status_detail")
    return stg_payments.groupBy(
        *columns(
            payment_month=utc_month("created_at"),
            payment_method=attributes.PAYMENT_METHOD,
        )
    ).agg(
        *columns(
            payments_count="count(*)",
            successful_count="count_if(status = 'SUCCESSFUL')",
            disputed_count="count_if(has_dispute_chargeback)",
            disputed_amount_usd=total_where("has_dispute_chargeback", "amount_usd"),
            dispute_rate=ratio("disputed_count", "successful_count"),
            refunded_count="count_if(status = 'REFUNDED')",
            refund_rate=ratio("refunded_count", "successful_count + refunded_count"),
            fraud_failed_count=f"count_if({failure_category} = 'FRAUD_RISK')",
            fraud_failure_rate=ratio("fraud_failed_count", "payments_count"),
        )
    )


class _DefectCheck(NamedTuple):
    """A data quality check, defined as SQL expressions evaluated on each record in a population."""

    issue_type: str
    net_amount: str = "NULL"
    absolute_amount: str = "NULL"


_PAYMENT_IMPACT_AMOUNTS = ("payment_amount_usd", "payment_amount_usd")

# Data quality checks, keyed by population and then by check name.
DEFECT_CHECKS = {
    "TRANSFERS": {
        "AMOUNT_MISMATCH": _DefectCheck(
            "if(has_amount_mismatch, amount_mismatch_type, NULL)",
            "amount_diff_usd",
            "abs(amount_diff_usd)",
        ),
        "RECEIPT_WITHOUT_DISBURSEMENT": _DefectCheck(
            "if(has_disbursement, NULL, 'MISSING_FK')", *_PAYMENT_IMPACT_AMOUNTS
        ),
        "FAILED_PAYMENT_WITH_RECEIPT": _DefectCheck(
            "if(payment_status = 'FAILED', 'STATUS_CONFLICT', NULL)",
            *_PAYMENT_IMPACT_AMOUNTS,
        ),
    },
    "SUCCESSFUL_PAYMENTS": {
        "SUCCESSFUL_PAYMENT_WITHOUT_RECEIPT": _DefectCheck(
            "if(has_receipt, NULL, 'PAYOUT_NOT_CREATED')", "amount_usd", "amount_usd"
        ),
    },
    "DISBURSEMENTS": {
        "DISBURSEMENT_TIMESTAMPS": _DefectCheck(
            "CASE WHEN updated_at IS NULL THEN 'UPDATED_AT_NULL'"
            " WHEN updated_at < created_at THEN 'UPDATED_BEFORE_CREATED' END"
        ),
    },
}


def mart_data_quality(
    fct_transfers: DataFrame, fct_payments: DataFrame, fct_disbursements: DataFrame
) -> DataFrame:
    """Aggregate source defects by month, with the share of records and the amounts affected."""
    transfers_df = _explode_defects(fct_transfers, "TRANSFERS", "payment_created_at")
    payments_df = _explode_defects(
        fct_payments.filter("is_successful"), "SUCCESSFUL_PAYMENTS", "created_at"
    )
    disbursements_df = _explode_defects(
        fct_disbursements, "DISBURSEMENTS", "created_at"
    )
    totals_df = (
        union_all([transfers_df, payments_df, disbursements_df])
        .groupBy("month", "check_name", "issue_type", "population")
        .agg(*columns(records="count(*)", net=total("net"), absolute=total("absolute")))
    )
    total_count = "max(if(check_name IS NULL, records, NULL)) OVER (PARTITION BY month, population)"
    return totals_df.select(
        *columns(
            "month",
            "check_name",
            "issue_type",
            "population",
            affected_records="records",
            total_records=f"if(month IS NULL, NULL, {total_count})",
            affected_pct=f"if(month IS NULL, NULL, {ratio('records', total_count)})",
            net_diff_usd="net",
            abs_diff_usd="absolute",
        )
    ).filter("check_name IS NOT NULL")


def _explode_defects(df: DataFrame, population: str, created_at_col: str) -> DataFrame:
    """Explode each record into one row per defect, plus one row with a null ``check_name``.

    The extra row counts the record, so one pass yields both the defects and the population size.
    """
    checks = DEFECT_CHECKS[population]
    stack_args = ", ".join(
        f"'{name}', {check.issue_type}, CAST({check.net_amount} AS DECIMAL(20, 2)),"
        f" CAST({check.absolute_amount} AS DECIMAL(20, 2))"
        for name, check in checks.items()
    )
    return df.selectExpr(
        f"{utc_month(created_at_col)} AS month",
        f"'{population}' AS population",
        f"stack({len(checks) + 1}, {stack_args}, NULL, NULL, NULL, NULL)"
        " AS (check_name, issue_type, net, absolute)",
    ).filter("check_name IS NULL OR issue_type IS NOT NULL")
