-- The providers' words for the state of a payout, by what they mean.
SELECT meaning, unnest(words) AS word
FROM (VALUES
    ('COMPLETED', ['PAID', 'COMPLETED', 'SUCCESS', 'DELIVERED']),
    ('FAILED', ['FAILED', 'REJECTED', 'PAYOUT_NOT_PROCESSED', 'ERROR_SENDING_PAYOUT_REQUEST']),
    ('CANCELLED', ['CANCELLED', 'CANCELLATION_IN_PROGRESS']),
    ('IN_PROGRESS', ['PAYABLE', 'IN_PROGRESS', 'PENDING', 'TO_BE_PROCESSED', 'TRANSMITTED',
                     'WIRE_RELEASED', 'WIRE_CONFIRMED']),
    ('ON_HOLD', ['ON_HOLD', 'HOLD_BY_COMPLIANCE', 'HOLD_BY_PAYER'])
) vocabulary(meaning, words)
