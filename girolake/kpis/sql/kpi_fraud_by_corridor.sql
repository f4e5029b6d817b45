WITH placed AS (
    SELECT p.amount_usd, p.status = 'FAILED' AND p.failure_category = 'FRAUD_RISK' AS is_fraud,
        own.corridor_name, (
            SELECT [t.corridor_name] FROM described_transfers t
            WHERE own.payment_id IS NULL AND t.user_id = p.user_id
                AND t.payment_created_at <= p.created_at
            ORDER BY t.payment_created_at DESC, t.payment_id DESC LIMIT 1
        ) AS inherited
    FROM described_payments p
    LEFT JOIN described_transfers own ON own.payment_id = p.payment_id
)
SELECT coalesce(corridor_name, inherited[1], 'UNKNOWN') AS corridor_name,
    count(*) AS payments_count, count(inherited) AS inherited_count,
    count(*) FILTER (is_fraud) AS fraud_failed_count,
    ifnull(sum(amount_usd) FILTER (is_fraud), 0) AS fraud_amount_usd,
    fraud_failed_count / payments_count AS fraud_failure_rate
FROM placed
GROUP BY 1
