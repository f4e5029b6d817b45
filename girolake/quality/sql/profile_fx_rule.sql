SELECT destination_currency, count(*) AS receipts_count, count(deviation) AS rule_checked,
    count(*) FILTER (abs(deviation) > 0.01) AS rule_broken, count(gap) AS payout_checked,
    count(*) FILTER (gap != 0) AS payout_differs, max(abs(gap))::DECIMAL(20, 2) AS max_payout_gap,
    min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM (
    SELECT *, destination_amount_local::DECIMAL(20, 2) - disbursement_amount_local AS gap,
        (amount_charged_usd::DECIMAL(19, 2) + promotion_amount_usd) * exchange_rate
            - destination_amount_local AS deviation
    FROM trf_payment_receipts
)
GROUP BY ALL
