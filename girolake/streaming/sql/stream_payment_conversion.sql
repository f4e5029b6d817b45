SELECT created_at::DATE AS date_day, ifnull(payment_method, 'UNKNOWN') AS payment_method,
    count(*) AS payments_count, count(*) FILTER (status = 'SUCCESSFUL') AS successful_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    count(*) FILTER (status = 'REFUNDED') AS refunded_count,
    ifnull(sum(amount_usd) FILTER (status = 'SUCCESSFUL'), 0) AS successful_amount_usd,
    successful_count / payments_count AS success_rate
FROM delivered_stg_payments
WHERE created_at IS NOT NULL
GROUP BY 1, 2
