"""Reference data: source system codes and their business meanings."""

# Valid payment statuses.
PAYMENT_STATUSES = (
    "SUCCESSFUL",
    "FAILED",
    "REFUNDED",
    "PENDING_USER_ACTION",
    "STARTED",
)

# Payment methods, by category.
PAYMENT_METHOD_CATEGORIES = {
    "CARD": ("CARD",),
    "DIGITAL_WALLET": ("APPLE_PAY", "WALLET_POC"),
    "CASH": ("CASH",),
    "BANK_TRANSFER": ("ACH",),
}

# Payment methods for which the source records the sender's US state.
METHODS_WITH_REQUEST_STATE = ("CASH", "ACH")

# Status details of failed payments, by failure category.
FAILURE_CATEGORIES = {
    "INSUFFICIENT_FUNDS": (
        "FAILED_DUE_TO_INSUFFICIENT_FUNDS",
        "FAILED_DUE_TO_EARLY_INSUFFICIENT_FUNDS_CHECK",
        "FAILED_DUE_TO_BALANCE_STALE",
        "FAILED_DUE_TO_BALANCE_NOT_PRESENT",
    ),
    "FRAUD_RISK": (
        "FAILED_DUE_TO_SUSPECTED_FRAUD_BY_PROCESSOR",
        "FAILED_DUE_TO_STOLEN_CARD",
        "FAILED_DUE_TO_REPORTED_LOST",
    ),
    "AUTHENTICATION": (
        "FAILED_DUE_TO_3DS_CHALLENGE_FAILED",
        "PENDING_USER_ACTION_3DS_CHALLENGE",
    ),
    "INVALID_CARD": (
        "FAILED_DUE_TO_CVV_ERROR",
        "FAILED_DUE_TO_EXPIRED_CARD",
        "FAILED_DUE_TO_CARD_INVALID",
    ),
    "PROVIDER_OR_BANK": (
        "FAILED_DUE_TO_BANK_REJECTION",
        "FAILED_DUE_TO_REJECTION_BY_PROVIDER",
        "FAILED_DUE_TO_PROVIDER_ERROR",
        "FAILED_DUE_TO_TERMINAL_ERROR",
        "FAILED_DUE_TO_EXTERNAL_CALL_FAILURE",
        "FAILED_TRANSACTION_EXPIRED_BY_PROVIDER",
    ),
    "INVALID_REQUEST": (
        "FAILED_DUE_TO_INVALID_AMOUNT",
        "FAILED_DUE_TO_INVALID_TRANSACTION",
        "FAILED_DUE_TO_INVALID_MERCHANT",
        "FAILED_DUE_TO_CASH_CODE_EXPIRE",
    ),
    "UNKNOWN_REASON": ("FAILED_DUE_TO_UNMAPPED_REASON",),
}

# Failure categories that a retry or a different payment method can resolve.
RECOVERABLE_FAILURES = ("INSUFFICIENT_FUNDS", "AUTHENTICATION", "PROVIDER_OR_BANK")

# Disbursement methods.
PAYOUT_METHODS = ("BANK", "CASH", "WALLET", "CASH DELIVERY")

# Provider-specific payout statuses, by normalized status group.
PAYOUT_STATUS_GROUPS = {
    "COMPLETED": ("PAID", "COMPLETED", "SUCCESS", "DELIVERED"),
    "FAILED": (
        "FAILED",
        "REJECTED",
        "PAYOUT_NOT_PROCESSED",
        "ERROR_SENDING_PAYOUT_REQUEST",
    ),
    "CANCELLED": ("CANCELLED", "CANCELLATION_IN_PROGRESS"),
    "IN_PROGRESS": (
        "PAYABLE",
        "IN_PROGRESS",
        "PENDING",
        "TO_BE_PROCESSED",
        "TRANSMITTED",
        "WIRE_RELEASED",
        "WIRE_CONFIRMED",
    ),
    "ON_HOLD": ("ON_HOLD", "HOLD_BY_COMPLIANCE", "HOLD_BY_PAYER"),
}
FINAL_PAYOUT_GROUPS = ("COMPLETED", "FAILED", "CANCELLED")
OPEN_PAYOUT_GROUPS = ("IN_PROGRESS", "ON_HOLD")

# Destination countries, by ISO code.
COUNTRY_NAMES = {
    "MX": "Mexico",
    "GT": "Guatemala",
    "HN": "Honduras",
    "SV": "El Salvador",
    "NI": "Nicaragua",
    "CR": "Costa Rica",
    "DO": "Dominican Republic",
    "CO": "Colombia",
    "EC": "Ecuador",
    "PE": "Peru",
    "BR": "Brazil",
}
SUBREGIONS = {
    "North America": ("MX",),
    "Central America": ("GT", "HN", "SV", "NI", "CR"),
    "Caribbean": ("DO",),
    "South America": ("CO", "EC", "PE", "BR"),
}

# ISO codes of the currencies in which beneficiaries are paid.
DESTINATION_CURRENCIES = ("MXN", "GTQ", "HNL", "COP", "USD", "DOP", "PEN", "BRL", "CRC")

# US states, the District of Columbia and Puerto Rico, by postal abbreviation.
US_STATES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "PR": "Puerto Rico",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}
