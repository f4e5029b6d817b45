WITH runs AS (
    SELECT run, row_number() OVER (ORDER BY run) AS nth, lead(run) OVER (ORDER BY run) AS next_run
    FROM (SELECT DISTINCT extract_date AS run FROM payment_changes)
), known AS (
    SELECT DISTINCT ON (run, id) *, if(upper(status) = 'SUCCESSFUL', created_at::DATE, NULL) AS day
    FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM payment_changes)
    JOIN runs ON ifnull(extract_date, DATE '0001-01-01') <= run
    ORDER BY updated_at DESC, created_at DESC, amount DESC, currency DESC, user_id DESC, status DESC
), segments AS (
    SELECT user_id, run, nth, next_run,
        if(min(day) >= run - 30, 'NEW', if(max(day) >= run - 60, 'ACTIVE', 'INACTIVE')) AS segment
    FROM known WHERE user_id IS NOT NULL GROUP BY user_id, run, nth, next_run
)
SELECT user_id, min(run) AS valid_from, last(next_run ORDER BY run) AS valid_to, segment,
    valid_to IS NULL AS is_current
FROM (SELECT *, nth - row_number() OVER (PARTITION BY user_id, segment ORDER BY run) AS stretch
      FROM segments)
GROUP BY user_id, segment, stretch
