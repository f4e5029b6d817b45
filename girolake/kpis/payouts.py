"""Payout KPIs: provider failures, delivery time percentiles and time spent in each status."""

from pyspark.sql import DataFrame

from girolake.functions import (
    columns,
    literal,
    minutes_between,
    one_of,
    ratio,
    utc_month,
)
from girolake.models import attributes, codes
from girolake.models.status_history import with_reverse_running_aggregates
from girolake.operators.windows import Running

# Maps conditions to reconciliation findings. The first match applies; None means no discrepancy.
_RECONCILIATION_RULES = {
    "completed_payouts > 1": "PAID_TWICE",
    "completed_payouts = int(payment_status <=> 'SUCCESSFUL')": None,
    "completed_payouts = 1": "PAID_WITHOUT_CHARGE",
    "attempts_count = 0": "NO_PAYOUT",
    one_of("payout_status_group", codes.OPEN_PAYOUT_GROUPS): "IN_FLIGHT",
    "payout_status_group IN ('FAILED', 'CANCELLED')": "UNDELIVERED",
    "true": "UNKNOWN",
}


def rank_providers(mart_payout_performance: DataFrame) -> DataFrame:
    """Rank providers by failed attempts, overall (scope ALL) and within each corridor."""
    count_columns = (
        "attempts_count",
        "completed_count",
        "failed_count",
        "retry_attempts_count",
    )
    providers = (
        mart_payout_performance.selectExpr(
            "*", "explode(array('ALL', corridor_name)) AS scope"
        )
        .filter("scope IS NOT NULL")
        .groupBy("scope", "provider")
        .agg(*columns(**{name: f"sum({name})" for name in count_columns}))
    )
    rank_window = (
        "OVER (PARTITION BY scope ORDER BY failed_count DESC, attempts_count, provider)"
    )
    return providers.select(
        *columns(
            "scope", "provider", failed_rank=f"bigint(row_number() {rank_window})"
        ),
        *columns(
            *count_columns,
            completion_rate=ratio("completed_count", "attempts_count"),
            failure_rate=ratio("failed_count", "attempts_count"),
            retry_rate=ratio("retry_attempts_count", "attempts_count"),
            attempts_share=ratio(
                "attempts_count", "sum(attempts_count) OVER (PARTITION BY scope)"
            ),
        ),
    )


def compute_delivery_percentiles(payouts: DataFrame) -> DataFrame:
    """Compute approximate percentiles of minutes to completion, by provider and corridor."""
    route_stats = (
        payouts.filter("is_completed AND minutes_since_creation IS NOT NULL")
        .groupBy(
            *columns(
                provider=attributes.PROVIDER, corridor_name=attributes.CORRIDOR_NAME
            )
        )
        .agg(
            *columns(
                completed_count="count(*)",
                percentiles="percentile_approx(minutes_since_creation, array(0.5, 0.9, 0.95))",
                slowest="max(minutes_since_creation)",
            )
        )
    )
    return route_stats.select(
        *columns(
            "provider",
            "corridor_name",
            "completed_count",
            p50_minutes="percentiles[0]",
            p90_minutes="percentiles[1]",
            p95_minutes="percentiles[2]",
            max_minutes="slowest",
        )
    )


def compute_sla_compliance(payouts: DataFrame, target_minutes: int = 30) -> DataFrame:
    """Compute the share of completed attempts under the SLA target, ignoring unknown durations."""
    return (
        payouts.filter("is_completed")
        .groupBy(
            *columns(
                month=utc_month("disbursement_created_at"),
                provider=attributes.PROVIDER,
                disbursement_method=attributes.PAYOUT_METHOD,
            )
        )
        .agg(
            *columns(
                completed_count="count(*)",
                timed_count="count(minutes_since_creation)",
                within_target_count=f"count_if(minutes_since_creation < {target_minutes:d})",
                sla_compliance=ratio("within_target_count", "timed_count"),
            )
        )
    )


def compute_provider_refunds_and_disputes(trf_transfers: DataFrame) -> DataFrame:
    """Aggregate payout outcomes, refunds and disputes by the provider of the last attempt."""
    is_cancelled = "payout_status_group = 'CANCELLED'"
    is_refunded = "payment_status = 'REFUNDED'"
    return (
        trf_transfers.filter("has_disbursement")
        .groupBy(*columns(provider=attributes.PROVIDER))
        .agg(
            *columns(
                transfers_count="count(*)",
                completed_count="count_if(payout_status_group = 'COMPLETED')",
                cancelled_count=f"count_if({is_cancelled})",
                successful_count="count_if(payment_status = 'SUCCESSFUL')",
                refunded_count=f"count_if({is_refunded})",
                cancelled_and_refunded_count=f"count_if({is_cancelled} AND {is_refunded})",
                disputed_count="count_if(has_dispute_chargeback)",
                completion_rate=ratio("completed_count", "transfers_count"),
                refund_rate=ratio(
                    "refunded_count", "successful_count + refunded_count"
                ),
                dispute_rate=ratio("disputed_count", "successful_count"),
            )
        )
    )


def compute_retry_outcomes(attempts: DataFrame) -> DataFrame:
    """Aggregate retry outcomes by the provider that failed and whether the retry was rerouted.

    Each failure is joined to the next attempt by payment and attempt number. That join key is
    unique on both sides, however many attempts a payment has. For a retry whose disbursement is
    missing, ``is_rerouted`` is null.
    """
    failures = attempts.filter("disbursement_status_group = 'FAILED'").select(
        *columns(
            "payment_id",
            attempt_number="attempt_number + 1",
            failed_provider=attributes.PROVIDER,
            failed_attempt_at="receipt_created_at",
        )
    )
    is_rerouted = (
        f"if(has_disbursement, {attributes.PROVIDER} != failed_provider, NULL)"
    )
    return (
        failures.join(
            attempts.filter("attempt_number > 1"), ["payment_id", "attempt_number"]
        )
        .groupBy(*columns("failed_provider", is_rerouted=is_rerouted))
        .agg(
            *columns(
                retries_count="count(*)",
                completed_count="count_if(disbursement_status_group = 'COMPLETED')",
                completion_rate=ratio("completed_count", "retries_count"),
                avg_minutes_to_retry=(
                    f"avg({minutes_between('failed_attempt_at', 'receipt_created_at')})"
                ),
            )
        )
    )


def find_unreconciled_payments(
    stg_payments: DataFrame, attempt_outcomes: DataFrame
) -> DataFrame:
    """Return the payments that do not reconcile with their payouts, each with a finding.

    A successful payment should have exactly one completed payout, and any other payment none.
    Attempts are aggregated to one row per payment before the join.
    """
    completed_id = "if(disbursement_status_group = 'COMPLETED', disbursement_id, NULL)"
    attempt_struct = (
        "struct(receipt_created_at, receipt_id, disbursement_status_group, provider)"
    )
    attempts_by_payment = attempt_outcomes.groupBy("payment_id").agg(
        *columns(
            attempts="count(*)",
            paid=f"count(DISTINCT {completed_id})",
            last=f"max({attempt_struct})",
        )
    )
    finding_cases = " ".join(
        f"WHEN {condition} THEN {literal(finding)}"
        for condition, finding in _RECONCILIATION_RULES.items()
    )
    return (
        stg_payments.join(attempts_by_payment, "payment_id", "left")
        .select(
            *columns("payment_id", "user_id", payment_status="status"),
            *columns(
                "amount_usd",
                attempts_count="coalesce(attempts, 0)",
                completed_payouts="coalesce(paid, 0)",
                payout_status_group="last.disbursement_status_group",
                provider="last.provider",
                finding=f"CASE {finding_cases} END",
            ),
        )
        .filter("finding IS NOT NULL")
    )


def compute_time_in_status(
    states: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Compute how long attempts stay in progress or on hold, by each interval's initial provider.

    ``states`` has one row per ``disbursement_id`` and ``valid_from``, like the status history. An
    interval ends at the next state in a different status group, so grouping by that end time
    collects the states of one interval.
    """
    exit_aggregates = {
        f"leaves_{group}": Running(
            "min", f"if(status_group = '{group}', NULL, valid_from)"
        )
        for group in codes.OPEN_PAYOUT_GROUPS
    }
    end_time_cases = " ".join(
        f"WHEN '{group}' THEN leaves_{group}" for group in codes.OPEN_PAYOUT_GROUPS
    )
    duration_minutes = minutes_between("started_at", "ended_at")
    return (
        with_reverse_running_aggregates(states, exit_aggregates, sized_by)
        .filter(one_of("status_group", codes.OPEN_PAYOUT_GROUPS))
        .groupBy(
            *columns(
                "disbursement_id",
                "status_group",
                ended_at=f"CASE status_group {end_time_cases} END",
            )
        )
        .agg(
            *columns(
                started_at="min(valid_from)", provider="min_by(provider, valid_from)"
            )
        )
        .groupBy(*columns(provider=attributes.PROVIDER), "status_group")
        .agg(
            *columns(
                disbursements_count="count(DISTINCT disbursement_id)",
                closed_spells="count(ended_at)",
                open_spells="count_if(ended_at IS NULL)",
                avg_minutes=f"avg({duration_minutes})",
                max_minutes=f"max({duration_minutes})",
            )
        )
    )
