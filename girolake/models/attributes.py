"""SQL expressions for the keys and descriptive attributes of code-based dimensions.

Each expression depends only on codes already present in the row. Dimension tables, facts, marts
and metrics all share these definitions, so they stay consistent without joins.
"""

from girolake.functions import classify, one_of, or_unknown, surrogate_key, translate
from girolake.models import codes

PAYMENT_METHOD = or_unknown("payment_method")
PAYMENT_METHOD_KEY = surrogate_key(PAYMENT_METHOD)
PAYMENT_METHOD_CATEGORY = classify(
    "payment_method", codes.PAYMENT_METHOD_CATEGORIES, "UNKNOWN"
)

CORRIDOR_CODES = ("destination_country_code", "destination_currency")
CORRIDOR_KEY = surrogate_key(*CORRIDOR_CODES)
CORRIDOR_NAME = "concat(destination_country_code, '-', destination_currency)"
COUNTRY_NAME = translate("destination_country_code", codes.COUNTRY_NAMES, "Unknown")
SUBREGION = classify("destination_country_code", codes.SUBREGIONS, "Unknown")

PROVIDER = or_unknown("provider")
PAYER_NAME = or_unknown("payer_name")
PAYOUT_METHOD = or_unknown("disbursement_method")
PAYOUT_PROVIDER_KEY = surrogate_key(PROVIDER, PAYER_NAME, PAYOUT_METHOD)


def status_detail(detail: str) -> str:
    """Return SQL for a payment's status detail, defaulting to NONE when null."""
    return f"coalesce({detail}, 'NONE')"


def payment_status_key(status: str, detail: str) -> str:
    """Return SQL for the surrogate key of a payment's status and detail."""
    return surrogate_key(status, status_detail(detail))


def failure_category(status: str, detail: str) -> str:
    """Return SQL for a payment's failure category; null unless the status is FAILED or null."""
    category = classify(detail, codes.FAILURE_CATEGORIES, "OTHER")
    return f"if(coalesce({status}, 'FAILED') = 'FAILED', {category}, NULL)"


def has_failure_category(*categories: str) -> str:
    """Return a SQL predicate matching staged FAILED payments in any of the given categories."""
    details = (
        detail
        for category in categories
        for detail in codes.FAILURE_CATEGORIES[category]
    )
    return f"(status = 'FAILED' AND {one_of('status_detail', details)})"


def payout_status_key(status: str) -> str:
    """Return SQL for the surrogate key of a payout status."""
    return surrogate_key(or_unknown(status))


def payout_status_group(status: str) -> str:
    """Return SQL mapping an uppercase provider status to its group; UNMAPPED if unknown or null."""
    return classify(status, codes.PAYOUT_STATUS_GROUPS, "UNMAPPED")
