"""Business rules that join payments, receipts and disbursements.

Every payout retry creates a new receipt that repeats the full amount. Amounts are therefore
taken from the payment and its last receipt only, never summed over receipts.
"""

from pyspark.sql import DataFrame

from girolake.functions import columns, minutes_between, total_where
from girolake.operators.joins import lookup_join
from girolake.operators.repeats import split_by_duplicate_keys
from girolake.operators.skew import precompute_hot_keys
from girolake.operators.versions import version_struct_expr
from girolake.operators.windows import (
    GROUP_SIZE,
    ROW_NUMBER,
    with_running_aggregates_by_key,
)

ATTEMPT_ORDER = ("created_at", "receipt_id")

# Receipt columns that describe the quoted payout to the beneficiary and its pricing.
RECEIPT_TERMS = (
    "destination_country_code",
    "destination_currency",
    "amount_charged_usd",
    "fee_usd",
    "exchange_rate",
    "promotion_amount_usd",
    "destination_amount_local",
)

# Rules that classify an amount mismatch between payment and receipt; the first match applies.
MISMATCH_TYPES = {
    "NEGATIVE_OR_ZERO_AMOUNT": "payment_amount_usd <= 0 OR amount_charged_usd < 0",
    "FEE_NOT_RECORDED": "amount_diff_usd > 0 AND fee_usd = 0",
    "RECEIPT_HIGHER": "amount_diff_usd < 0",
    "OTHER": "true",
}


def trf_payment_receipts(
    stg_receipts: DataFrame,
    stg_disbursements: DataFrame,
    rough_receipts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per receipt, with its attempt number within the payment and its disbursement.

    Receipts with a null payment id are numbered as one group.
    """
    attempts = _with_attempt_numbers(stg_receipts, rough_receipts)
    return _as_payment_receipts(attempts, stg_disbursements, rough_receipts)


def sifted_payment_receipts(
    stg_receipts: DataFrame, stg_disbursements: DataFrame
) -> DataFrame:
    """Compute :func:`trf_payment_receipts` from materialized staging tables.

    Payments with a single attempt are numbered without a shuffle.
    """
    precompute_hot_keys(stg_receipts, ["payment_id", "disbursement_id"])
    unique_df, maybe_duplicate_df = split_by_duplicate_keys(stg_receipts, "payment_id")
    single_attempts = unique_df.select(
        *columns("*", attempt_number="1L", attempts_count="1L")
    )
    attempts = single_attempts.unionByName(
        _with_attempt_numbers(maybe_duplicate_df, stg_receipts)
    )
    return _as_payment_receipts(attempts, stg_disbursements, stg_receipts)


def _with_attempt_numbers(receipts: DataFrame, sized_by: DataFrame | None) -> DataFrame:
    return with_running_aggregates_by_key(
        receipts,
        key="payment_id",
        order=ATTEMPT_ORDER,
        aggregates={"attempt_number": ROW_NUMBER, "attempts_count": GROUP_SIZE},
        sized_by=sized_by,
    )


def _as_payment_receipts(
    attempts: DataFrame, stg_disbursements: DataFrame, sized_by: DataFrame | None
) -> DataFrame:
    return _with_disbursement(attempts, stg_disbursements, sized_by).select(
        *columns(
            "receipt_id", "payment_id", "disbursement_id", "user_id", "beneficiary_id"
        ),
        *columns("attempt_number", "attempts_count"),
        *columns(is_last_attempt="attempt_number = attempts_count"),
        *columns(*RECEIPT_TERMS, receipt_created_at="created_at"),
        *columns(
            "has_disbursement",
            "disbursement_method",
            "disbursement_status",
            "disbursement_status_group",
            "provider",
            "payer_name",
            "disbursement_amount_local",
            "disbursement_created_at",
            "disbursement_updated_at",
        ),
    )


def attempt_outcomes(
    stg_receipts: DataFrame,
    stg_disbursements: DataFrame,
    rough_receipts: DataFrame | None = None,
) -> DataFrame:
    """Join receipts to disbursements; a cheaper input for reports that need no attempt numbers."""
    receipts = stg_receipts.withColumnRenamed("created_at", "receipt_created_at")
    return _with_disbursement(receipts, stg_disbursements, rough_receipts)


def payout_times(attempt_outcomes: DataFrame) -> DataFrame:
    """Compute :func:`payouts` without attempt numbers."""
    return payouts(attempt_outcomes)


def payouts(trf_payment_receipts: DataFrame) -> DataFrame:
    """Return the attempts that reached a provider, with a completion flag and elapsed minutes.

    The elapsed time is null if the update timestamp precedes the creation timestamp.
    """
    created_col = "disbursement_created_at"
    updated_col = "disbursement_updated_at"
    minutes = minutes_between(created_col, updated_col)
    return trf_payment_receipts.filter("has_disbursement").select(
        *columns(
            "*",
            is_completed="disbursement_status_group = 'COMPLETED'",
            minutes_since_creation=f"if({updated_col} < {created_col}, NULL, {minutes})",
        )
    )


def get_last_attempts(receipts: DataFrame) -> DataFrame:
    """Return the last staged receipt and the attempt count for each payment id.

    Accepts receipts with or without the disbursement and beneficiary foreign keys. Aggregating
    instead of filtering the numbered attempts avoids a window.
    """
    receipt_struct = version_struct_expr(
        receipts.drop("user_id"), ["payment_id"], ATTEMPT_ORDER
    )
    return (
        receipts.groupBy("payment_id")
        .agg(*columns(attempts_count="count(*)", receipt=f"max({receipt_struct})"))
        .selectExpr("payment_id", "attempts_count", "receipt.*")
        .withColumnRenamed("created_at", "receipt_created_at")
    )


def reconciled_payments(stg_payments: DataFrame, receipt_terms: DataFrame) -> DataFrame:
    """Reconcile each payment that has a receipt against its last receipt's principal plus fee.

    The result is the transfers without payout columns, which is all that financial reports need.
    """
    return _reconcile_payments(stg_payments, get_last_attempts(receipt_terms))


def _reconcile_payments(stg_payments: DataFrame, last_receipts: DataFrame) -> DataFrame:
    payments = stg_payments.select(
        *columns(
            "payment_id",
            "user_id",
            "payment_method",
            "has_dispute_chargeback",
            payment_status="status",
            payment_status_detail="status_detail",
            payment_created_at="created_at",
            payment_updated_at="updated_at",
            payment_amount_usd="amount_usd",
        )
    )
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in MISMATCH_TYPES.items()
    )
    return payments.join(last_receipts, "payment_id").select(
        *columns(
            "*",
            expected_amount_usd="CAST(amount_charged_usd + fee_usd AS DECIMAL(20, 2))",
            amount_diff_usd="CAST(payment_amount_usd - expected_amount_usd AS DECIMAL(20, 2))",
            has_amount_mismatch="amount_diff_usd != 0",
            amount_mismatch_type=f"CASE WHEN amount_diff_usd = 0 THEN NULL {when_clauses} END",
        )
    )


def trf_transfers(
    stg_payments: DataFrame,
    stg_receipts: DataFrame,
    stg_disbursements: DataFrame,
    rough_receipts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per payment with a receipt: last attempt, reconciliation and delivery time."""
    reconciled_df = reconciled_payments(stg_payments, stg_receipts)
    return with_payout(reconciled_df, stg_disbursements, rough_receipts)


def transfers_from_attempts(
    stg_payments: DataFrame, trf_payment_receipts: DataFrame
) -> DataFrame:
    """Compute :func:`trf_transfers` from materialized attempts with their numbers and payouts."""
    last_attempts = trf_payment_receipts.filter("is_last_attempt").drop("user_id")
    return _as_transfers(_reconcile_payments(stg_payments, last_attempts))


def with_payout(
    reconciled_df: DataFrame,
    stg_disbursements: DataFrame,
    rough_receipts: DataFrame | None = None,
) -> DataFrame:
    """Build transfers by joining reconciled payments to the outcome of their last attempt.

    Delivery time is measured from payment creation, so it includes earlier failed attempts.
    """
    return _as_transfers(
        _with_disbursement(reconciled_df, stg_disbursements, rough_receipts)
    )


def _as_transfers(enriched_df: DataFrame) -> DataFrame:
    is_completed = "disbursement_status_group = 'COMPLETED'"
    return enriched_df.select(
        *columns(
            "payment_id",
            "user_id",
            "payment_status",
            "payment_status_detail",
            "payment_method",
            "has_dispute_chargeback",
            "payment_created_at",
            "payment_updated_at",
            "receipt_id",
            "disbursement_id",
            "beneficiary_id",
            "attempts_count",
            "destination_country_code",
            "destination_currency",
            "exchange_rate",
            "destination_amount_local",
            "receipt_created_at",
            "has_disbursement",
            "disbursement_method",
            payout_status="disbursement_status",
            payout_status_group="disbursement_status_group",
        ),
        *columns(
            "provider",
            "payer_name",
            "disbursement_updated_at",
            "payment_amount_usd",
            "amount_charged_usd",
            "fee_usd",
            "promotion_amount_usd",
            "expected_amount_usd",
            "amount_diff_usd",
            payout_completed_at=f"if({is_completed}, disbursement_updated_at, NULL)",
            minutes_to_complete=minutes_between(
                "payment_created_at", "payout_completed_at"
            ),
        ),
        *columns("has_amount_mismatch", "amount_mismatch_type"),
    )


def trf_user_activity(stg_payments: DataFrame) -> DataFrame:
    """Return one row per sender, aggregating all their payments, with or without a receipt."""
    is_successful = "status = 'SUCCESSFUL'"
    return stg_payments.groupBy("user_id").agg(
        *columns(
            first_payment_at="min(created_at)",
            first_successful_payment_at=f"min(created_at) FILTER (WHERE {is_successful})",
            last_successful_payment_at=f"max(created_at) FILTER (WHERE {is_successful})",
            payments_count="count(*)",
            successful_payments_count=f"count_if({is_successful})",
            lifetime_tpv_usd=total_where(is_successful, "amount_usd"),
        )
    )


def _with_disbursement(
    receipts: DataFrame, stg_disbursements: DataFrame, sized_by: DataFrame | None
) -> DataFrame:
    """Left join each receipt to its disbursement and flag matches in ``has_disbursement``."""
    cols_to_prefix = (
        "status",
        "status_group",
        "amount_local",
        "created_at",
        "updated_at",
    )
    disbursements = stg_disbursements.select(
        *columns("disbursement_id", "disbursement_method", "provider", "payer_name"),
        *columns(
            is_known="true", **{f"disbursement_{name}": name for name in cols_to_prefix}
        ),
    )
    joined_df = lookup_join(
        receipts, disbursements, "disbursement_id", "receipt_id", sized_by
    )
    return joined_df.select(*columns("*", has_disbursement="is_known IS NOT NULL"))
