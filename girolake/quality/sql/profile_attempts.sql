SELECT payment_status, payout_attempts_count AS receipts_count, count(*) AS payments_count,
    sum(amount_usd) AS amount_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_status) AS share_of_status
FROM fct_payments
GROUP BY payment_status, payout_attempts_count
