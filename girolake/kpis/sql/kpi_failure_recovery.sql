WITH followed AS (
    SELECT failure_category, payment_method, amount_usd, (
        SELECT first(later.payment_method ORDER BY later.created_at, later.payment_id)
        FROM described_payments later
        WHERE later.user_id = failed.user_id AND later.status = 'SUCCESSFUL'
            AND later.created_at > failed.created_at
            AND later.created_at <= failed.created_at + INTERVAL 24 HOURS
    ) AS next_method
    FROM described_payments failed
    WHERE status = 'FAILED'
)
SELECT failure_category, payment_method, count(*) AS failed_count,
    count(next_method) AS recovered_count,
    count(*) FILTER (next_method != payment_method) AS other_method_count,
    recovered_count / failed_count AS recovery_rate,
    ifnull(sum(amount_usd) FILTER (next_method IS NULL), 0) AS unrecovered_amount_usd
FROM followed
GROUP BY failure_category, payment_method
