SELECT *, disputed_count / transfers_count AS dispute_rate,
    disputed_count / sum(disputed_count) OVER () AS share_of_disputes,
    rank() OVER (ORDER BY disputed_count DESC) AS dispute_rank
FROM (
    SELECT user_id, sum(transfers_count)::BIGINT AS transfers_count,
        sum(disputed_count)::BIGINT AS disputed_count,
        sum(disputed_count * is_first_payment_day::INT)::BIGINT AS first_day_disputed_count,
        sum(ifnull(promotion_cost_usd, 0)) AS promotion_cost_usd
    FROM mart_user_daily GROUP BY user_id
)
WHERE disputed_count > 0
