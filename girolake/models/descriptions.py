"""Table and column descriptions for the warehouse, stored as table metadata at build time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_DESCRIPTIONS = {
    "trf_payment_receipts": "One row per receipt: a payout attempt in the order of its payment.",
    "trf_transfers": "One row per payment with a receipt: its last attempt, with plain codes.",
    "trf_user_activity": "One row per sender: the span and volume of all their payments.",
    "dim_date": "One row per UTC day of the reporting calendar.",
    "dim_corridor": "One row per pair of destination country and currency in use.",
    "dim_payment_method": "One row per way in which senders have paid.",
    "dim_payment_status": "One row per pair of payment status and detail in use.",
    "dim_disbursement_status": "One row per payout status in use.",
    "dim_payout_provider": "One row per route: provider, paying institution and payout method.",
    "dim_user": "One row per sender, with their cohort.",
    "fct_payments": "One row per payment, whatever its status.",
    "fct_disbursements": "One row per receipt whose disbursement exists.",
    "fct_transfers": "One row per payment with a receipt; retries add no money.",
    "mart_finance_daily": "One row per day, corridor and payment method of successful transfers.",
    "mart_payment_conversion": "One row per day and payment method: how payments ended.",
    "mart_payout_performance": "One row per day, provider and corridor: how payout attempts went.",
    "mart_user_cohorts": "One row per cohort and month in which it made a successful payment.",
    "mart_user_daily": "One row per sender and day on which they made a successful transfer.",
    "mart_risk": "One row per month and payment method: disputes, refunds and fraud.",
    "mart_data_quality": "One row per month, check and kind of defect found in the sources.",
}

# Descriptions shared by all tables, unless overridden in _COLUMN_DESCRIPTIONS_BY_TABLE.
_COLUMN_DESCRIPTIONS = {
    # Identifiers and keys.
    "payment_id": "Identifier of the charge to the sender.",
    "receipt_id": "Identifier of the receipt, which links a payment to one payout attempt.",
    "disbursement_id": "Identifier of the payout attempt that the receipt names.",
    "user_id": "Identifier of the sender.",
    "beneficiary_id": "Identifier of the person who is to receive the money.",
    "date_key": "The day as the number yyyymmdd.",
    "payment_created_date_key": "UTC day on which the payment was created, as yyyymmdd.",
    "receipt_created_date_key": "UTC day on which the last receipt was issued, as yyyymmdd.",
    "disbursement_created_date_key": "UTC day on which the payout attempt began, as yyyymmdd.",
    "payout_completed_date_key": "UTC day of delivery, as yyyymmdd; null until then.",
    "corridor_key": "Hash of destination country and currency that identifies the corridor.",
    "payment_method_key": "Hash that identifies the payment method.",
    "payment_status_key": "Hash that identifies the pair of payment status and detail.",
    "disbursement_status_key": "Hash that identifies the payout status.",
    "payout_provider_key": "Hash that identifies provider, paying institution and payout method.",
    # Payments.
    "payment_status": "State of the charge in upper case, such as SUCCESSFUL, FAILED or REFUNDED.",
    "payment_status_detail": "The processor's finer state or reason for a failure.",
    "failure_category": "Broad cause of a failure; null for payments known not to have failed.",
    "payment_method": "How the sender paid, such as CARD, CASH or ACH.",
    "payment_method_category": "Family that the payment method belongs to.",
    "reports_request_state": "Whether payments by this method say where the sender was.",
    "request_state_code": "Where the sender was, usually a US state; upper case but not validated.",
    "total_intents": "Number of tries that the processor reports for the charge.",
    "has_dispute_chargeback": "Whether the sender has disputed the charge.",
    "is_successful": "Whether the charge stands; null if its status is missing.",
    "is_successful_payment": "Whether the charge stands; null if its status is missing.",
    "is_refunded": "Whether the charge was paid back; null if its status is missing.",
    "is_failed": "Whether the charge did not go through; null if its status is missing.",
    "has_receipt": "Whether at least one payout was attempted for the payment.",
    "payout_attempts_count": "Number of receipts of the payment; 0 if it has none.",
    "is_payout_not_created": "Whether the sender was charged although no payout was attempted.",
    # Corridors.
    "destination_country_code": "ISO code of the country to which the receipt sends the money.",
    "destination_currency": "ISO code of the currency in which the receipt pays out.",
    "country_code": "ISO code of the destination country.",
    "country_name": "English name of the destination country; Unknown for unlisted codes.",
    "subregion": "Part of the Americas in which the destination lies; Unknown for unlisted codes.",
    "currency_code": "ISO code of the payout currency.",
    "is_usd_destination": "Whether beneficiaries are paid in US dollars, without conversion.",
    "corridor_name": "Country and currency code, as in MX-MXN; null if either is missing.",
    # Payouts.
    "attempt_number": "Place of the receipt among those of its payment, from 1, oldest first.",
    "attempts_count": "Number of payout attempts that the payment has in all.",
    "is_last_attempt": "Whether this is the payment's newest receipt, whose money counts.",
    "is_retried": "Whether the payment needed more than one payout attempt.",
    "has_disbursement": "Whether the payout attempt that the receipt names exists in the source.",
    "disbursement_method": "How the beneficiary gets the money, such as BANK, CASH or WALLET.",
    "provider": "Partner that carries out the payout.",
    "payer_name": "Bank, shop or wallet that hands the money to the beneficiary.",
    "disbursement_status": "State of a payout attempt in the provider's words, in upper case.",
    "payout_status": "State of the last payout attempt in the provider's words, in upper case.",
    "status_group": "What the status means: COMPLETED, FAILED, CANCELLED, IN_PROGRESS or the like.",
    "disbursement_status_group": "Outcome of the attempt in common terms; UNMAPPED for new words.",
    "payout_status_group": "Outcome of the last attempt in common terms; null if it is missing.",
    "is_final": "Whether a payout with this status has come to an end.",
    "is_completed": "Whether this attempt delivered the money.",
    "is_payout_completed": "Whether the last attempt delivered the money; null if it is missing.",
    # Record-level amounts.
    "amount_usd": "What the sender was charged, fee included, in USD.",
    "payment_amount_usd": "What the sender was charged, fee included, in USD.",
    "amount_charged_usd": "Principal on the receipt, without the fee, in USD.",
    "fee_usd": "Fee on the receipt, in USD.",
    "promotion_amount_usd": "Bonus that the service adds at its own cost, in USD.",
    "exchange_rate": "Units of the destination currency per USD.",
    "destination_amount_local": "What the receipt promises, in the destination currency.",
    "disbursement_amount_local": "What the attempt pays out, in the destination currency.",
    "amount_local": "What the attempt pays out, in the destination currency.",
    "expected_amount_usd": "Principal plus fee of the last receipt, in USD.",
    "amount_diff_usd": "The charge less principal and fee of the last receipt, in USD.",
    "has_amount_mismatch": "Whether charge and last receipt differ; null if an amount is missing.",
    "amount_mismatch_type": "Likely reason why charge and receipt differ; null if they agree.",
    # Timestamps and durations.
    "payment_created_at": "When the payment was created.",
    "payment_updated_at": "When the payment last changed.",
    "receipt_created_at": "When the receipt was issued.",
    "disbursement_created_at": "When the payout attempt began.",
    "disbursement_updated_at": "When the payout attempt last changed.",
    "payout_completed_at": "When the last attempt delivered the money; null until then.",
    "minutes_to_complete": "Whole minutes from the payment to delivery, earlier attempts included.",
    "minutes_since_creation": "Whole minutes up to the attempt's last change; null if negative.",
    # Calendar attributes.
    "date_day": "UTC day on which the records of the row were created.",
    "year": "Calendar year of the day.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month_name": "English name of the month.",
    "month_start_date": "First day of the month.",
    "year_month": "Year and month as the text yyyy-mm.",
    "week_of_year": "ISO 8601 number of the week, 1 to 53.",
    "week_start_date": "Monday of the week.",
    "day_of_month": "Number of the day within its month, 1 to 31.",
    "day_of_week": "Number of the weekday, from 1 for Monday to 7 for Sunday.",
    "day_name": "English name of the weekday.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "is_month_end": "Whether the day is the last of its month.",
    "payment_month": "First day of the UTC month in which the payments were created.",
    # Senders.
    "first_payment_at": "When the sender first tried to pay.",
    "first_successful_payment_at": "When the sender first paid successfully; null if never.",
    "last_successful_payment_at": "When the sender last paid successfully; null if never.",
    "first_payment_date": "UTC day on which the sender first tried to pay.",
    "first_successful_payment_date": "UTC day of the sender's first successful payment.",
    "cohort_month": "First day of the UTC month of the sender's first successful payment.",
    "has_successful_payment": "Whether the sender has paid successfully at least once.",
    "is_repeat_user": "Whether the sender has paid successfully at least twice.",
    "successful_payments_count": "Number of the sender's successful payments.",
    "lifetime_tpv_usd": "Sum of all successful payments of the sender, in USD.",
    "days_since_first_payment": "Days from the sender's first successful payment to this day.",
    "is_first_payment_day": "Whether the sender first paid successfully on this day.",
    "payment_methods_used": "Number of different payment methods that the sender used that day.",
    "corridors_used": "Number of different corridors that the sender used that day.",
    "activity_month": "First day of the UTC month in which the payments were made.",
    "months_since_cohort": "Months from the cohort's first month to the month of activity.",
    "cohort_users": "Number of senders whom the cohort's month brought in.",
    "active_users": "Number of the cohort's senders who paid successfully in the month.",
    "retention_rate": "Active senders as a share of the cohort, from 0 to 1.",
    "tpv_per_cohort_user_usd": "Volume of the month per member of the cohort, in USD.",
    # Revenue.
    "transfers_count": "Number of successful payments that have a receipt.",
    "active_senders": "Number of different senders; it cannot be added up over rows.",
    "tpv_usd": "Total payment volume: the sum of the successful charges, in USD.",
    "principal_usd": "Sum of the principals on the last receipts, in USD.",
    "fee_revenue_usd": "Sum of the fees on the last receipts, in USD.",
    "promotion_cost_usd": "Sum of the bonuses on the last receipts, in USD.",
    "net_revenue_usd": "Fees less bonuses, in USD.",
    "take_rate": "Fees as a share of the volume.",
    "avg_ticket_usd": "Volume per transfer, in USD.",
    "retried_count": "Number of transfers that needed more than one payout attempt.",
    # Conversion and risk.
    "payments_count": "Number of payments of any status.",
    "successful_count": "Number of payments whose charge stands.",
    "failed_count": "Number of payments that did not go through.",
    "refunded_count": "Number of payments that were paid back.",
    "success_rate": "Successful payments as a share of all payments.",
    "attempted_amount_usd": "Sum of the payments of any status, in USD.",
    "successful_amount_usd": "Sum of the successful payments, in USD.",
    "failed_insufficient_funds_count": "Number of failures for lack of funds or over a limit.",
    "failed_fraud_risk_count": "Number of failures on suspicion of fraud.",
    "failed_authentication_count": "Number of failures to confirm who the sender is.",
    "failed_invalid_card_count": "Number of failures because the card could not be used.",
    "failed_provider_or_bank_count": "Number of failures on the side of the processor or bank.",
    "failed_invalid_request_count": "Number of failures because the request was unacceptable.",
    "failed_other_count": "Number of failures whose cause is unknown or unlisted.",
    "disputed_count": "Number of payments that the sender has disputed.",
    "disputed_amount_usd": "Sum of the disputed payments, in USD.",
    "dispute_rate": "Disputed payments of any status per successful payment.",
    "fraud_failed_count": "Number of payments that failed on suspicion of fraud.",
    "fraud_failure_rate": "Failures on suspicion of fraud as a share of all payments.",
    # Payout performance.
    "completed_count": "Number of payout attempts that delivered the money.",
    "cancelled_count": "Number of payout attempts that were or are being called off.",
    "in_progress_count": "Number of payout attempts that are still under way.",
    "on_hold_count": "Number of payout attempts that are being held back.",
    "completion_rate": "Completed attempts as a share of all attempts.",
    "retry_attempts_count": "Number of attempts that were not the first of their payment.",
    "retry_rate": "Retries as a share of all attempts.",
    "avg_minutes_to_complete": "Mean duration of the completed attempts, in minutes.",
    "median_minutes_to_complete": "Approximate median duration of completed attempts, in minutes.",
    # Data quality.
    "check_name": "The rule that the records break.",
    "issue_type": "The way in which they break it.",
    "population": "The kind of record that the rule is about.",
    "affected_records": "Number of records of the month that have the defect.",
    "total_records": "Number of all records of the population in the month.",
    "affected_pct": "Affected records as a share of the population, from 0 to 1.",
    "net_diff_usd": "Sum of the signed differences, or else of the affected payments, in USD.",
    "abs_diff_usd": "Sum of the absolute differences, or else of the affected payments, in USD.",
}

_COLUMN_DESCRIPTIONS_BY_TABLE = {
    "dim_date": {
        "date_day": "The calendar day.",
        "month": "Number of the month, 1 to 12.",
    },
    "fct_payments": {
        "created_at": _COLUMN_DESCRIPTIONS["payment_created_at"],
        "updated_at": _COLUMN_DESCRIPTIONS["payment_updated_at"],
    },
    "fct_disbursements": {
        "created_at": _COLUMN_DESCRIPTIONS["disbursement_created_at"],
        "updated_at": _COLUMN_DESCRIPTIONS["disbursement_updated_at"],
    },
    "mart_payment_conversion": {"refund_rate": "Refunds as a share of all payments."},
    "mart_payout_performance": {
        "attempts_count": "Number of payout attempts, retries included.",
        "failed_count": "Number of payout attempts that failed or were rejected.",
    },
    "mart_user_cohorts": {
        "transfers_count": "Number of successful payments, with receipt or not."
    },
    "mart_risk": {
        "refund_rate": "Refunds as a share of the successful and refunded payments."
    },
    "mart_data_quality": {
        "month": "First day of the UTC month in which the records were created."
    },
}


def add_column_comments(table_name: str, df: DataFrame) -> DataFrame:
    """Attach each column's description as comment metadata, which is preserved in Parquet."""
    if table_name not in TABLE_DESCRIPTIONS:
        return df
    comments = _COLUMN_DESCRIPTIONS | _COLUMN_DESCRIPTIONS_BY_TABLE.get(table_name, {})
    return df.select(
        [F.col(c).alias(c, metadata={"comment": comments[c]}) for c in df.columns]
    )
