WITH compared AS (
    SELECT payment_id, amount_usd, attempts_count,
        sum(amount_charged_usd + fee_usd) FILTER (is_last_attempt) AS of_last,
        sum(amount_charged_usd + fee_usd) AS of_all
    FROM stg_payments JOIN trf_payment_receipts USING (payment_id)
    GROUP BY ALL
)
SELECT if(attempts_count = 1, 'SINGLE', 'RETRIED') AS attempt_group, count(*) AS payments_count,
    count(*) FILTER (amount_usd = of_last) AS equal_to_last,
    count(*) FILTER (amount_usd = of_all) AS equal_to_sum,
    count(*) FILTER ((amount_usd = of_last OR amount_usd = of_all) IS NOT TRUE) AS equal_to_neither,
    sum(amount_usd) AS payments_usd, sum(of_last) AS last_receipts_usd,
    sum(of_all) AS all_receipts_usd,
    (all_receipts_usd - payments_usd) / nullif(payments_usd, 0) AS overstatement
FROM compared
GROUP BY attempt_group
