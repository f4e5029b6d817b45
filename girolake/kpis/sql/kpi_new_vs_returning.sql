SELECT *, tpv_usd / transfers_count AS avg_ticket_usd,
    disputed_count / transfers_count AS dispute_rate,
    tpv_usd / nullif(sum(tpv_usd) OVER (PARTITION BY month), 0) AS tpv_share
FROM (
    SELECT date_trunc('month', date_day)::DATE AS month,
        if(days_since_first_payment = 0, 'NEW', 'RETURNING') AS sender_type,
        count(DISTINCT user_id) AS senders, sum(transfers_count)::BIGINT AS transfers_count,
        sum(ifnull(tpv_usd, 0)) AS tpv_usd,
        sum(ifnull(promotion_cost_usd, 0)) AS promotion_cost_usd,
        sum(disputed_count)::BIGINT AS disputed_count
    FROM mart_user_daily GROUP BY ALL
)
