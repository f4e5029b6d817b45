SELECT cohort_month, payment_method, corridor_name, count(DISTINCT user_id) AS senders,
    count(*) AS transfers_count, sum(ifnull(payment_amount_usd, 0)) AS tpv_usd,
    sum(ifnull(fee_usd, 0)) - sum(ifnull(promotion_amount_usd, 0)) AS net_revenue_usd,
    net_revenue_usd / nullif(tpv_usd, 0) AS net_take_rate,
    count(*) FILTER (has_dispute_chargeback) AS disputed_count,
    disputed_count / transfers_count AS dispute_rate,
    rank() OVER (ORDER BY net_revenue_usd DESC) AS revenue_rank
FROM described_transfers
JOIN dim_user USING (user_id)
WHERE succeeded
GROUP BY cohort_month, payment_method, corridor_name
