"""The four subjects that metrics aggregate, and the dimensions each can be grouped by.

Dimensions are named ``<entity>__<attribute>``. Dates take a grain suffix: ``metric_time__month``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from girolake.functions import period_start, utc_day
from girolake.functions.dates import GRAINS
from girolake.lake.store import MONTH_PARTITION_COLUMN
from girolake.models import attributes


@dataclass(frozen=True)
class Dimension:
    """A SQL expression over the subject's table, or over a lookup table joined through ``via``.

    ``via`` is the lookup table and its join key. ``by_month`` derives the same value from the
    partition column of a materialized table, so that filters on it prune partitions.
    For time dimensions finer than a month, ``grain`` is the period the date is truncated to.
    """

    expression: str
    via: tuple[str, str] | None = None
    by_month: str | None = None
    grain: str | None = None


@dataclass(frozen=True, eq=False)
class Subject:
    """A source table that metrics aggregate over.

    ``instant`` is the event timestamp column, if any. ``sized_by`` is a cheaper table with the
    same senders, used to detect skewed join keys.
    """

    name: str
    table: str
    row_id: str
    dimensions: Mapping[str, Dimension]
    instant: str | None = None
    sized_by: str = "rough_payments"


def _build_entity_dimensions(entity: str, **expressions: str) -> dict[str, Dimension]:
    return {f"{entity}__{name}": Dimension(sql) for name, sql in expressions.items()}


def _periods(name: str, date_expr: str, finest: str = "day") -> dict[str, Dimension]:
    """Build a date dimension per grain from ``finest`` up; the bare name uses the finest grain."""
    grains = GRAINS[GRAINS.index(finest) :]
    by_grain = {
        f"{name}__{grain}": Dimension(period_start(date_expr, grain))
        for grain in grains
    }
    return {name: Dimension(date_expr), **by_grain}


def _build_event_time_dimensions(
    timestamp_col: str, *names: str
) -> dict[str, Dimension]:
    """Build event time dimensions for each of ``names`` at every grain."""

    def build_dimension(grain: str) -> Dimension:
        start = period_start(utc_day(timestamp_col), grain)
        if GRAINS.index(grain) < GRAINS.index("month"):
            return Dimension(start, grain=grain)
        return Dimension(start, by_month=period_start(MONTH_PARTITION_COLUMN, grain))

    by_suffix = {"": build_dimension("day")} | {
        f"__{grain}": build_dimension(grain) for grain in GRAINS
    }
    return {name + suffix: dim for name in names for suffix, dim in by_suffix.items()}


_CORRIDOR_DIMENSIONS = _build_entity_dimensions(
    "corridor",
    corridor_name=attributes.CORRIDOR_NAME,
    country_code="destination_country_code",
    country_name=attributes.COUNTRY_NAME,
    subregion=attributes.SUBREGION,
    currency_code="destination_currency",
)
_PAYMENT_METHOD_DIMENSIONS = _build_entity_dimensions(
    "payment_method",
    method=attributes.PAYMENT_METHOD,
    payment_method_category=attributes.PAYMENT_METHOD_CATEGORY,
)
_USER_DIMENSIONS = {
    **_periods("user__cohort_month", "cohort_month", finest="month"),
    **_periods("user__first_successful_payment_date", "first_successful_payment_date"),
    **_build_entity_dimensions(
        "user",
        is_repeat_user="is_repeat_user",
        has_successful_payment="has_successful_payment",
    ),
}
_JOINED_USER_DIMENSIONS = {
    name: replace(dim, via=("dim_user", "user_id"))
    for name, dim in _USER_DIMENSIONS.items()
}

TRANSFERS = Subject(
    name="transfers",
    table="reconciled_payments",
    row_id="payment_id",
    instant="payment_created_at",
    dimensions={
        **_build_event_time_dimensions(
            "payment_created_at", "metric_time", "transfer__payment_created_at"
        ),
        **_build_entity_dimensions(
            "transfer",
            is_successful_payment="payment_status = 'SUCCESSFUL'",
            is_retried="attempts_count > 1",
            has_dispute_chargeback="has_dispute_chargeback",
        ),
        **_CORRIDOR_DIMENSIONS,
        **_PAYMENT_METHOD_DIMENSIONS,
        **_JOINED_USER_DIMENSIONS,
    },
)

# Payments have no corridor: it comes from the receipt, which most failed payments lack.
PAYMENTS = Subject(
    name="payments",
    table="stg_payments",
    row_id="payment_id",
    instant="created_at",
    dimensions={
        **_build_event_time_dimensions(
            "created_at", "metric_time", "payment__created_at"
        ),
        "payment__is_payout_not_created": Dimension(
            "is_payout_not_created", via=("fct_payments", "payment_id")
        ),
        **_build_entity_dimensions(
            "payment_status",
            status="status",
            payment_status_detail=attributes.status_detail("status_detail"),
            failure_category=attributes.failure_category("status", "status_detail"),
        ),
        **_PAYMENT_METHOD_DIMENSIONS,
        **_JOINED_USER_DIMENSIONS,
    },
)

PAYOUTS = Subject(
    name="payout attempts",
    table="payouts",
    row_id="receipt_id",
    sized_by="rough_receipts",
    instant="disbursement_created_at",
    dimensions={
        **_build_event_time_dimensions(
            "disbursement_created_at", "metric_time", "disbursement__created_at"
        ),
        **_build_entity_dimensions(
            "disbursement", disbursement_status_group="disbursement_status_group"
        ),
        **_build_entity_dimensions(
            "payout_provider",
            provider=attributes.PROVIDER,
            payer_name=attributes.PAYER_NAME,
            disbursement_method=attributes.PAYOUT_METHOD,
        ),
        **_CORRIDOR_DIMENSIONS,
        **_JOINED_USER_DIMENSIONS,
    },
)

SENDERS = Subject(
    name="senders",
    table="dim_user",
    row_id="user_id",
    dimensions={
        **_periods("metric_time", "first_successful_payment_date"),
        **_USER_DIMENSIONS,
    },
)

SUBJECTS = (TRANSFERS, PAYMENTS, PAYOUTS, SENDERS)
