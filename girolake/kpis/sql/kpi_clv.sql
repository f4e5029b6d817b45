SELECT *, sum(net_revenue_usd) OVER (PARTITION BY cohort_month ORDER BY activity_month)
        AS cumulative_net_revenue_usd,
    cumulative_net_revenue_usd / cohort_users AS clv_usd
FROM (
    SELECT cohort_month, activity_month, months_since_cohort, cohort_users, (
        SELECT ifnull(sum(fee_usd), 0) - ifnull(sum(promotion_amount_usd), 0)
        FROM described_transfers t JOIN dim_user u USING (user_id)
        WHERE t.succeeded AND u.cohort_month = c.cohort_month AND t.month = c.activity_month
    ) AS net_revenue_usd
    FROM mart_user_cohorts c
    WHERE activity_month IS NOT NULL
)
