SELECT 'payments_amount_non_negative' AS test_name, payment_id AS record_id, amount_usd
FROM stg_payments
WHERE sign(amount_usd) = -1
UNION ALL
SELECT 'receipts_amounts_valid', receipt_id, amount_charged_usd
FROM stg_receipts
WHERE NOT (amount_charged_usd >= 0 AND (amount_charged_usd != 0 OR promotion_amount_usd > 0)
    AND fee_usd >= 0 AND promotion_amount_usd >= 0
    AND exchange_rate > 0 AND destination_amount_local > 0)
