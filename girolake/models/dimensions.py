"""Dimension tables of the star schema, built from the distinct codes in current records."""

from pyspark.sql import DataFrame

from girolake.functions import columns, one_of, or_unknown, utc_day, utc_month
from girolake.models import attributes, codes


def dim_corridor(receipt_terms: DataFrame) -> DataFrame:
    """Return one row per destination country and currency, including unusual pairs and nulls."""
    corridors_df = receipt_terms.select(*attributes.CORRIDOR_CODES).distinct()
    return corridors_df.select(
        *columns(
            corridor_key=attributes.CORRIDOR_KEY,
            country_code="destination_country_code",
            country_name=attributes.COUNTRY_NAME,
            subregion=attributes.SUBREGION,
            currency_code="destination_currency",
            is_usd_destination="destination_currency = 'USD'",
            corridor_name=attributes.CORRIDOR_NAME,
        )
    )


def dim_payment_method(stg_payments: DataFrame) -> DataFrame:
    """Return one row per payment method."""
    methods_df = stg_payments.select(
        *columns(payment_method=attributes.PAYMENT_METHOD)
    ).distinct()
    return methods_df.select(
        *columns(
            payment_method_key=attributes.PAYMENT_METHOD_KEY,
            payment_method="payment_method",
            payment_method_category=attributes.PAYMENT_METHOD_CATEGORY,
            reports_request_state=one_of(
                "payment_method", codes.METHODS_WITH_REQUEST_STATE
            ),
        )
    )


def dim_payment_status(stg_payments: DataFrame) -> DataFrame:
    """Return one row per payment status and detail, with the corresponding failure category."""
    statuses_df = stg_payments.select(
        *columns("status", detail=attributes.status_detail("status_detail"))
    ).distinct()
    return statuses_df.select(
        *columns(
            payment_status_key=attributes.payment_status_key("status", "detail"),
            payment_status="status",
            payment_status_detail="detail",
            failure_category=attributes.failure_category("status", "detail"),
        )
    )


def dim_disbursement_status(stg_disbursements: DataFrame) -> DataFrame:
    """Return one row per payout status, with its status group and a terminal state flag."""
    statuses_df = stg_disbursements.select(
        *columns(status=or_unknown("status"))
    ).distinct()
    return statuses_df.select(
        *columns(
            disbursement_status_key=attributes.payout_status_key("status"),
            disbursement_status="status",
            status_group=attributes.payout_status_group("status"),
            is_final=one_of("status_group", codes.FINAL_PAYOUT_GROUPS),
        )
    )


def dim_payout_provider(stg_disbursements: DataFrame) -> DataFrame:
    """Return one row per provider, paying institution and payout method."""
    routes_df = stg_disbursements.select(
        *columns(
            provider=attributes.PROVIDER,
            payer_name=attributes.PAYER_NAME,
            disbursement_method=attributes.PAYOUT_METHOD,
        )
    ).distinct()
    return routes_df.select(
        *columns(payout_provider_key=attributes.PAYOUT_PROVIDER_KEY), "*"
    )


def dim_user(trf_user_activity: DataFrame) -> DataFrame:
    """Return one row per sender, with the month of their first successful payment as the cohort."""
    return trf_user_activity.select(
        *columns(
            "user_id",
            first_payment_date=utc_day("first_payment_at"),
            first_successful_payment_date=utc_day("first_successful_payment_at"),
            cohort_month=utc_month("first_successful_payment_at"),
            has_successful_payment="successful_payments_count >= 1",
            is_repeat_user="successful_payments_count >= 2",
        ),
        *columns("payments_count", "successful_payments_count", "lifetime_tpv_usd"),
    )
