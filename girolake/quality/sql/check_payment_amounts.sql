SELECT payment_id, receipt_id, amount_usd,
    (amount_charged_usd::DECIMAL(20, 2) + fee_usd)::DECIMAL(20, 2) AS expected_amount_usd,
    (amount_usd - expected_amount_usd)::DECIMAL(20, 2) AS amount_diff_usd
FROM stg_payments
JOIN stg_receipts USING (payment_id)
QUALIFY count(*) OVER (PARTITION BY payment_id) = 1 AND amount_diff_usd NOT BETWEEN -0.01 AND 0.01
