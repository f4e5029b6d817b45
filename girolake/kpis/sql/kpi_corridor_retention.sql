WITH sent AS (
    SELECT * FROM described_transfers WHERE succeeded AND user_id IS NOT NULL AND month IS NOT NULL
), firsts AS (
    SELECT *, EXISTS (
        FROM sent later
        WHERE later.user_id = t.user_id AND later.month = t.month + INTERVAL 1 MONTH
    ) AS came_back
    FROM (SELECT DISTINCT ON (user_id) * FROM sent ORDER BY payment_created_at, payment_id) t
)
SELECT month AS first_month, corridor_name, count(*) AS new_senders,
    avg(minutes_to_complete) AS avg_first_minutes, count(*) FILTER (came_back) AS retained_senders,
    avg(came_back::INT) AS retention_rate
FROM firsts
GROUP BY ALL
