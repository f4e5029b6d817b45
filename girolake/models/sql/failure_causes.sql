-- The detailed statuses of a failed charge, by cause.
SELECT cause, unnest(details) AS detail
FROM (VALUES
    ('INSUFFICIENT_FUNDS', [
        'FAILED_DUE_TO_INSUFFICIENT_FUNDS', 'FAILED_DUE_TO_EARLY_INSUFFICIENT_FUNDS_CHECK',
        'FAILED_DUE_TO_BALANCE_STALE', 'FAILED_DUE_TO_BALANCE_NOT_PRESENT']),
    ('FRAUD_RISK', [
        'FAILED_DUE_TO_SUSPECTED_FRAUD_BY_PROCESSOR', 'FAILED_DUE_TO_STOLEN_CARD',
        'FAILED_DUE_TO_REPORTED_LOST']),
    ('AUTHENTICATION', [
        'FAILED_DUE_TO_3DS_CHALLENGE_FAILED', 'PENDING_USER_ACTION_3DS_CHALLENGE']),
    ('INVALID_CARD', [
        'FAILED_DUE_TO_CVV_ERROR', 'FAILED_DUE_TO_EXPIRED_CARD', 'FAILED_DUE_TO_CARD_INVALID']),
    ('PROVIDER_OR_BANK', [
        'FAILED_DUE_TO_BANK_REJECTION', 'FAILED_DUE_TO_REJECTION_BY_PROVIDER',
        'FAILED_DUE_TO_PROVIDER_ERROR', 'FAILED_DUE_TO_TERMINAL_ERROR',
        'FAILED_DUE_TO_EXTERNAL_CALL_FAILURE', 'FAILED_TRANSACTION_EXPIRED_BY_PROVIDER']),
    ('INVALID_REQUEST', [
        'FAILED_DUE_TO_INVALID_AMOUNT', 'FAILED_DUE_TO_INVALID_TRANSACTION',
        'FAILED_DUE_TO_INVALID_MERCHANT', 'FAILED_DUE_TO_CASH_CODE_EXPIRE']),
    ('UNKNOWN_REASON', ['FAILED_DUE_TO_UNMAPPED_REASON'])
) vocabulary(cause, details)
