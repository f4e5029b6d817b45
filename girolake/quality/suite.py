"""The data quality check suite for the warehouse.

Severity ``warn`` is used for known source data issues and for codes that the dimensions already
map to a fallback category. Everything else is an error.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

import pyarrow as pa

from girolake.functions import literal
from girolake.models import codes
from girolake.models.lineage import get_models_in_layers
from girolake.models.transformations import MISMATCH_TYPES, RECEIPT_TERMS
from girolake.operators.reshape import constant_table
from girolake.quality import assertions
from girolake.quality.checks import (
    Check,
    Comparison,
    accepted_values,
    no_row_where,
    not_null,
    relationship,
    unique,
    unique_combination,
)
from girolake.warehouse import Warehouse

# Primary key of each table. Must be non-null and unique.
PRIMARY_KEYS = {
    "payments": "id",
    "receipts": "id",
    "disbursements": "id",
    "stg_payments": "payment_id",
    "stg_receipts": "receipt_id",
    "stg_disbursements": "disbursement_id",
    "trf_payment_receipts": "receipt_id",
    "trf_transfers": "payment_id",
    "trf_user_activity": "user_id",
    "dim_date": "date_key",
    "dim_corridor": "corridor_key",
    "dim_payment_method": "payment_method_key",
    "dim_payment_status": "payment_status_key",
    "dim_disbursement_status": "disbursement_status_key",
    "dim_payout_provider": "payout_provider_key",
    "dim_user": "user_id",
    "fct_payments": "payment_id",
    "fct_disbursements": "receipt_id",
    "fct_transfers": "payment_id",
}

# Alternate keys, which are unique as long as the source data is valid.
ALTERNATE_KEYS = {
    "stg_receipts": "disbursement_id",
    "trf_payment_receipts": "disbursement_id",
    "dim_date": "date_day",
    "dim_payment_method": "payment_method",
    "fct_disbursements": "disbursement_id",
    "fct_transfers": "receipt_id",
}

# Star schema foreign keys, each mapped to the table whose primary key it references.
FOREIGN_KEYS = {
    "fct_payments": {
        "user_id": "dim_user",
        "payment_created_date_key": "dim_date",
        "payment_method_key": "dim_payment_method",
        "payment_status_key": "dim_payment_status",
    },
    "fct_disbursements": {
        "payment_id": "fct_payments",
        "user_id": "dim_user",
        "disbursement_created_date_key": "dim_date",
        "corridor_key": "dim_corridor",
        "payout_provider_key": "dim_payout_provider",
        "disbursement_status_key": "dim_disbursement_status",
    },
    "fct_transfers": {
        "payment_id": "fct_payments",
        "user_id": "dim_user",
        "payment_created_date_key": "dim_date",
        "receipt_created_date_key": "dim_date",
        "payout_completed_date_key": "dim_date",
        "corridor_key": "dim_corridor",
        "payment_method_key": "dim_payment_method",
        "payment_status_key": "dim_payment_status",
        "payout_provider_key": "dim_payout_provider",
        "disbursement_status_key": "dim_disbursement_status",
    },
}

# Foreign keys that are null until the payout reaches the corresponding stage.
NULLABLE_KEYS = {
    ("fct_transfers", "payout_completed_date_key"),
    ("fct_transfers", "payout_provider_key"),
    ("fct_transfers", "disbursement_status_key"),
}

# Columns that must be non-null, in addition to the keys above and the mart grain columns.
REQUIRED_COLUMNS = {
    "stg_payments": (
        "user_id",
        "amount_usd",
        "currency",
        "status",
        "has_dispute_chargeback",
        "created_at",
    ),
    "stg_receipts": (
        "user_id",
        "payment_id",
        "beneficiary_id",
        *RECEIPT_TERMS,
        "created_at",
    ),
    "stg_disbursements": (
        "user_id",
        "disbursement_method",
        "status",
        "status_group",
        "provider",
        "payer_name",
        "created_at",
    ),
    "trf_payment_receipts": ("payment_id", "attempt_number"),
    "trf_transfers": ("user_id", "attempts_count", "has_amount_mismatch"),
    "trf_user_activity": ("first_payment_at",),
    "dim_corridor": ("country_code", "currency_code"),
    "dim_payment_status": ("payment_status", "payment_status_detail"),
    "dim_disbursement_status": ("disbursement_status",),
    "dim_payout_provider": ("provider", "payer_name"),
    "fct_transfers": ("disbursement_id",),
}

_KEYS = [*PRIMARY_KEYS.items(), *ALTERNATE_KEYS.items()]
_NOT_NULL_COLUMNS = [
    (model, column)
    for columns_by_model in (FOREIGN_KEYS, REQUIRED_COLUMNS, assertions.MART_GRAINS)
    for model, model_columns in columns_by_model.items()
    for column in model_columns
]

UNIQUE_CHECKS = [unique(model, column) for model, column in _KEYS]

NOT_NULL_CHECKS = [
    *(
        not_null(*column_ref)
        for column_ref in dict.fromkeys(_KEYS + _NOT_NULL_COLUMNS)
        if column_ref not in NULLABLE_KEYS
    ),
    not_null("stg_disbursements", "amount_local", "warn"),
    not_null("stg_disbursements", "destination_country_code", "warn"),
]

ACCEPTED_VALUES_CHECKS = [
    accepted_values("stg_payments", "currency", ["USD"]),
    accepted_values("stg_payments", "status", codes.PAYMENT_STATUSES),
    accepted_values(
        "stg_payments",
        "payment_method",
        chain(*codes.PAYMENT_METHOD_CATEGORIES.values()),
    ),
    accepted_values("stg_receipts", "destination_country_code", codes.COUNTRY_NAMES),
    accepted_values(
        "stg_receipts", "destination_currency", codes.DESTINATION_CURRENCIES
    ),
    accepted_values("stg_disbursements", "disbursement_method", codes.PAYOUT_METHODS),
    accepted_values("stg_disbursements", "status_group", codes.PAYOUT_STATUS_GROUPS),
    accepted_values(
        "stg_disbursements", "destination_country_code", codes.COUNTRY_NAMES
    ),
    accepted_values(
        "stg_disbursements", "destination_currency", codes.DESTINATION_CURRENCIES
    ),
    accepted_values("trf_transfers", "amount_mismatch_type", MISMATCH_TYPES),
    accepted_values(
        "dim_corridor", "country_name", codes.COUNTRY_NAMES.values(), "warn"
    ),
    accepted_values(
        "dim_payment_status", "failure_category", codes.FAILURE_CATEGORIES, "warn"
    ),
    accepted_values(
        "dim_disbursement_status", "status_group", codes.PAYOUT_STATUS_GROUPS, "warn"
    ),
]

RELATIONSHIP_CHECKS = [
    relationship("stg_receipts", "payment_id", ("stg_payments", "payment_id")),
    relationship(
        "stg_receipts",
        "disbursement_id",
        ("stg_disbursements", "disbursement_id"),
        "warn",
    ),
    *(
        relationship(fact, column, (parent, PRIMARY_KEYS[parent]))
        for fact, keys in FOREIGN_KEYS.items()
        for column, parent in keys.items()
    ),
]

AMOUNT_CHECKS = [
    no_row_where(
        "payments_amount_non_negative",
        "stg_payments",
        assertions.NEGATIVE_PAYMENT,
        severity="warn",
    ),
    no_row_where(
        "receipts_amounts_valid",
        "stg_receipts",
        assertions.IMPOSSIBLE_RECEIPT,
        severity="warn",
    ),
    no_row_where(
        "payment_amount_matches_receipt",
        "stg_payments",
        assertions.SINGLE_RECEIPT_MISMATCH,
        severity="warn",
        comparison=Comparison(
            assertions.single_receipt_amounts, ("stg_payments", "stg_receipts")
        ),
    ),
]

GRAIN_CHECKS = [
    unique_combination(mart, grain) for mart, grain in assertions.MART_GRAINS.items()
]

RATE_CHECKS = [
    no_row_where(
        "rate_between_0_and_1", mart, assertions.outside_unit_interval(rate), rate
    )
    for mart, rates in assertions.MART_RATES.items()
    for rate in rates
]


def _build_totals_comparison(total_names: Sequence[str]) -> Comparison:
    reconcile = partial(assertions.reconciled_totals, totals=total_names)
    return Comparison(reconcile, assertions.get_reconciliation_models(total_names))


# Only two totals must reconcile for any input. The others can also differ because of null dates,
# unknown senders or dates outside the date dimension.
RECONCILIATION_CHECKS = [
    no_row_where(
        f"{name}_reconciles",
        model,
        f"check_name = {literal(name)} AND NOT passed",
        severity="error" if name in ("transfers_tpv", "risk_payments") else "warn",
        comparison=_build_totals_comparison([name]),
    )
    for name, ((model, _), _) in assertions.RECONCILED_TOTALS.items()
]

ALL_CHECKS = tuple(
    chain(
        UNIQUE_CHECKS,
        NOT_NULL_CHECKS,
        ACCEPTED_VALUES_CHECKS,
        RELATIONSHIP_CHECKS,
        AMOUNT_CHECKS,
        GRAIN_CHECKS,
        RATE_CHECKS,
        RECONCILIATION_CHECKS,
    )
)


def get_checks_for_models(models: Iterable[str]) -> tuple[Check, ...]:
    """Return the checks defined on the given models."""
    selected_models = set(models)
    return tuple(check for check in ALL_CHECKS if check.model in selected_models)


def with_precomputed_totals(
    warehouse: Warehouse, checks: Sequence[Check]
) -> Sequence[Check]:
    """Return ``checks`` with reconciliation results computed eagerly, in one scan per table.

    The checks are returned unchanged if fewer than two are reconciliation checks.
    """
    named_checks = zip(assertions.RECONCILED_TOTALS, RECONCILIATION_CHECKS, strict=True)
    total_names = [name for name, check in named_checks if check in checks]
    if len(total_names) < 2:
        return checks
    schema = pa.schema({"check_name": "string", "passed": "bool"})
    results = (
        _build_totals_comparison(total_names)
        .rows(warehouse)
        .select(schema.names)
        .collect()
    )
    precomputed = Comparison(
        partial(constant_table, warehouse.spark, schema, results), models=()
    )
    return [
        (
            replace(check, comparison=precomputed)
            if check in RECONCILIATION_CHECKS
            else check
        )
        for check in checks
    ]


STAGING_CHECKS = get_checks_for_models(get_models_in_layers("staging"))
