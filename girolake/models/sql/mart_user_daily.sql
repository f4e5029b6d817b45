SELECT user_id, t.date_day, u.cohort_month,
    t.date_day - u.first_successful_payment_date AS days_since_first_payment,
    days_since_first_payment = 0 AS is_first_payment_day, count(*) AS transfers_count,
    count(DISTINCT t.payment_method_key) AS payment_methods_used,
    count(DISTINCT t.corridor_key) AS corridors_used, sum(t.payment_amount_usd) AS tpv_usd,
    sum(t.fee_usd) AS fee_revenue_usd, sum(t.promotion_amount_usd) AS promotion_cost_usd,
    tpv_usd / transfers_count AS avg_ticket_usd,
    count(*) FILTER (t.attempts_count >= 2) AS retried_count,
    count(*) FILTER (t.has_dispute_chargeback) AS disputed_count
FROM described_transfers t
JOIN dim_user u USING (user_id)
WHERE t.succeeded AND year(t.date_day) = 2026
GROUP BY user_id, t.date_day, u.cohort_month, u.first_successful_payment_date
