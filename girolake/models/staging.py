"""Staging models: the latest version of each record, with clean names and upper-case codes.

Deduplication requires a shuffle and cleaning does not, so they are separate steps. A build
materializes the ``current_`` tables and exposes the ``stg_`` models as views over them.
"""

from pyspark.sql import DataFrame

from girolake.functions import columns, strip
from girolake.lake.store import MONTH_PARTITION_COLUMN
from girolake.models.attributes import payout_status_group
from girolake.operators.repeats import split_by_duplicate_keys
from girolake.operators.versions import latest
from girolake.sources.catalog import DISBURSEMENTS, PAYMENTS, RECEIPTS, Source

PAYMENT_COLUMNS = {
    "payment_id": "id",
    "user_id": "user_id",
    "amount_usd": "amount",
    "currency": "upper(currency)",
    "status": "upper(status)",
    "status_detail": "upper(detailed_status)",
    "payment_method": "upper(type)",
    "total_intents": "total_intents",
    "request_state_code": "upper(location_of_request_state_code)",
    "has_dispute_chargeback": "has_dispute_chargeback",
    "created_at": "created_at",
    "updated_at": "updated_at",
}

RECEIPT_COLUMNS = {
    "receipt_id": "id",
    "user_id": "user_id",
    "payment_id": "payment_id",
    "disbursement_id": "disbursement_id",
    "beneficiary_id": "beneficiary_id",
    "destination_country_code": "upper(destination_country_code)",
    "destination_currency": "upper(destination_currency)",
    "amount_charged_usd": "amount_charged",
    "fee_usd": "fee",
    "exchange_rate": "exchange_rate",
    "promotion_amount_usd": "promotion_amount",
    "destination_amount_local": "destination_amount",
    "created_at": "created_at",
}
RECEIPT_FOREIGN_KEYS = ("disbursement_id", "beneficiary_id")

_COUNTRY = f"upper({strip('destination_country')})"
DISBURSEMENT_COLUMNS = {
    "disbursement_id": "id",
    "user_id": "user_id",
    "disbursement_method": "upper(type)",
    "status": "upper(status)",
    "raw_status": "upper(raw_status)",
    "provider_status": "provider_status",
    "amount_local": "amount",
    "provider": "disbursement_provider",
    "payer_name": "payer_destination_name",
    "destination_country_code": f"if({_COUNTRY} = 'COSTA RICA', 'CR', {_COUNTRY})",
    "destination_currency": "upper(destination_currency)",
    "created_at": "created_at",
    "updated_at": "updated_at",
}


def get_latest_versions(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return the latest raw record for each id."""
    # Downstream joins would push this filter into some scans of the table but not others.
    # Applying it explicitly keeps their plans identical, so they reuse one shuffle.
    return latest(raw_df.filter("id IS NOT NULL"), ["id"], source.recency)


def current_payments(payments: DataFrame) -> DataFrame:
    """Return the latest raw record for each payment."""
    return get_latest_versions(payments, PAYMENTS)


def current_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest raw record for each receipt."""
    return get_latest_versions(receipts, RECEIPTS)


def current_disbursements(disbursements: DataFrame) -> DataFrame:
    """Return the latest raw record for each payout attempt."""
    return get_latest_versions(disbursements, DISBURSEMENTS)


def get_latest_versions_low_shuffle(raw_df: DataFrame, source: Source) -> DataFrame:
    """Deduplicate like :func:`get_latest_versions`, without shuffling single-version records.

    Use this when materializing the result. Reports benefit more from reusing the full shuffle
    in their joins.
    """
    unique_df, maybe_duplicate_df = split_by_duplicate_keys(
        raw_df.filter("id IS NOT NULL"), "id"
    )
    return unique_df.unionByName(get_latest_versions(maybe_duplicate_df, source))


def sifted_payments(payments: DataFrame) -> DataFrame:
    """Compute :func:`current_payments` with less shuffling, for materialization."""
    return get_latest_versions_low_shuffle(payments, PAYMENTS)


def sifted_receipts(receipts: DataFrame) -> DataFrame:
    """Compute :func:`current_receipts` with less shuffling, for materialization."""
    return get_latest_versions_low_shuffle(receipts, RECEIPTS)


def sifted_disbursements(disbursements: DataFrame) -> DataFrame:
    """Compute :func:`current_disbursements` with less shuffling, for materialization."""
    return get_latest_versions_low_shuffle(disbursements, DISBURSEMENTS)


def rough_payments(payments: DataFrame) -> DataFrame:
    """Return the raw payments (about one row each), to estimate key skew without a shuffle."""
    return payments


def rough_receipts(receipts: DataFrame) -> DataFrame:
    """Return the raw receipts (about one row each), to estimate key skew without a shuffle."""
    return receipts


def stg_payments(current_payments: DataFrame) -> DataFrame:
    """Return one row per charge. Codes are left untrimmed so the data tests can flag padding."""
    partition_cols = [
        name for name in current_payments.columns if name == MONTH_PARTITION_COLUMN
    ]
    return current_payments.select(*columns(**PAYMENT_COLUMNS), *partition_cols)


def stg_receipts(current_receipts: DataFrame) -> DataFrame:
    """Return one row per receipt, with a unit suffix on every amount column."""
    return current_receipts.select(*columns(**RECEIPT_COLUMNS))


def receipt_terms(receipts: DataFrame) -> DataFrame:
    """Return the staged receipts without the disbursement and beneficiary foreign keys.

    Every column is a deduplication tiebreaker, so Spark cannot prune any. These two long ids come
    last in the sort order, though, and cannot affect the other selected values. Dropping them
    early cuts the scan and the shuffle by a third for reports that do not need them.
    """
    exprs = {
        name: sql
        for name, sql in RECEIPT_COLUMNS.items()
        if name not in RECEIPT_FOREIGN_KEYS
    }
    return current_receipts(receipts.drop(*RECEIPT_FOREIGN_KEYS)).select(
        *columns(**exprs)
    )


def stg_disbursements(current_disbursements: DataFrame) -> DataFrame:
    """Return one row per payout attempt, with an ISO country code and a status group."""
    cleaned_df = current_disbursements.select(*columns(**DISBURSEMENT_COLUMNS))
    return cleaned_df.select(*columns("*", status_group=payout_status_group("status")))
