WITH months AS (
    SELECT date_trunc('month', date_day)::DATE AS month, count(DISTINCT user_id) AS active_senders,
        sum(ifnull(fee_revenue_usd, 0) - ifnull(promotion_cost_usd, 0)) AS net_revenue_usd,
        net_revenue_usd / active_senders AS revenue_per_sender_usd
    FROM mart_user_daily GROUP BY month
)
SELECT now.*, now.net_revenue_usd - past.net_revenue_usd AS revenue_change_usd,
    (now.active_senders - past.active_senders) * past.revenue_per_sender_usd AS sender_effect_usd,
    revenue_change_usd - sender_effect_usd AS intensity_effect_usd
FROM months now
LEFT JOIN months past ON past.month + INTERVAL 1 MONTH = now.month
