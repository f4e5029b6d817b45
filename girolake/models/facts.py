"""Fact tables of the star schema: payments, payout attempts and transfers."""

from pyspark.sql import DataFrame

from girolake.functions import columns, date_key, utc_day
from girolake.models import attributes


def fct_payments(stg_payments: DataFrame, receipt_terms: DataFrame) -> DataFrame:
    """Return one row per payment of any status, flagging successful ones with no payout attempt."""
    attempt_counts_df = receipt_terms.groupBy("payment_id").agg(
        *columns(attempts="count(*)")
    )
    return stg_payments.join(attempt_counts_df, "payment_id", "left").select(
        *columns(
            "payment_id",
            "user_id",
            payment_created_date_key=date_key(utc_day("created_at")),
            payment_method_key=attributes.PAYMENT_METHOD_KEY,
            payment_status_key=attributes.payment_status_key("status", "status_detail"),
            amount_usd="amount_usd",
            payment_status="status",
            is_successful="status = 'SUCCESSFUL'",
            is_refunded="status = 'REFUNDED'",
            is_failed="status = 'FAILED'",
            has_dispute_chargeback="has_dispute_chargeback IS TRUE",
        ),
        *columns(
            "request_state_code",
            "total_intents",
            has_receipt="attempts IS NOT NULL",
            payout_attempts_count="coalesce(attempts, 0)",
            is_payout_not_created="status = 'SUCCESSFUL' AND attempts IS NULL",
        ),
        *columns("created_at", "updated_at"),
    )


def fct_disbursements(payouts: DataFrame) -> DataFrame:
    """Return one row per receipt with a matching disbursement, using the receipt's corridor."""
    return payouts.select(
        *columns(
            "disbursement_id",
            "receipt_id",
            "payment_id",
            "user_id",
            disbursement_created_date_key=date_key(utc_day("disbursement_created_at")),
            corridor_key=attributes.CORRIDOR_KEY,
            payout_provider_key=attributes.PAYOUT_PROVIDER_KEY,
            disbursement_status_key=attributes.payout_status_key("disbursement_status"),
            amount_local="disbursement_amount_local",
        ),
        *columns(
            "disbursement_status_group",
            "is_completed",
            "attempt_number",
            "attempts_count",
            "is_last_attempt",
            "minutes_since_creation",
            created_at="disbursement_created_at",
            updated_at="disbursement_updated_at",
        ),
    )


def fct_transfers(trf_transfers: DataFrame) -> DataFrame:
    """Return one row per payment with a receipt. Pending milestones and payout keys are null."""
    status_key = attributes.payment_status_key(
        "payment_status", "payment_status_detail"
    )
    payout_status_key = attributes.payout_status_key("payout_status")
    return trf_transfers.select(
        *columns(
            "payment_id",
            "receipt_id",
            "disbursement_id",
            "user_id",
            payment_created_date_key=date_key(utc_day("payment_created_at")),
            receipt_created_date_key=date_key(utc_day("receipt_created_at")),
            payout_completed_date_key=date_key(utc_day("payout_completed_at")),
            corridor_key=attributes.CORRIDOR_KEY,
            payment_method_key=attributes.PAYMENT_METHOD_KEY,
            payment_status_key=status_key,
            payout_provider_key=f"if(has_disbursement, {attributes.PAYOUT_PROVIDER_KEY}, NULL)",
            disbursement_status_key=f"if(has_disbursement, {payout_status_key}, NULL)",
        ),
        *columns(
            "payment_amount_usd",
            "amount_charged_usd",
            "fee_usd",
            "promotion_amount_usd",
            "exchange_rate",
            "destination_amount_local",
            "payment_status",
            "payout_status_group",
            is_successful_payment="payment_status = 'SUCCESSFUL'",
            is_payout_completed="payout_status_group = 'COMPLETED'",
        ),
        *columns("has_disbursement", "attempts_count", is_retried="attempts_count > 1"),
        *columns(
            "minutes_to_complete",
            "has_dispute_chargeback",
            "expected_amount_usd",
            "amount_diff_usd",
            "has_amount_mismatch",
            "amount_mismatch_type",
            "payment_created_at",
            "receipt_created_at",
            "payout_completed_at",
        ),
    )
