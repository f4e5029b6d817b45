WITH months AS (
    SELECT month, check_name, sum(affected_records)::BIGINT AS affected_records,
        sum(ifnull(abs_diff_usd, 0)) AS abs_diff_usd
    FROM mart_data_quality
    WHERE month IS NOT NULL AND check_name != 'DISBURSEMENT_TIMESTAMPS'
    GROUP BY ALL
)
SELECT now.*, ifnull(past.abs_diff_usd, 0) AS previous_abs_diff_usd,
    now.abs_diff_usd - previous_abs_diff_usd AS change_usd,
    change_usd / nullif(previous_abs_diff_usd, 0) AS change_rate,
    rank() OVER (PARTITION BY now.check_name ORDER BY now.abs_diff_usd DESC) AS review_rank
FROM months now
LEFT JOIN months past ON past.check_name = now.check_name
    AND past.month + INTERVAL 1 MONTH = now.month
