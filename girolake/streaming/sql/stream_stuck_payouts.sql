WITH clock AS (
    SELECT greatest(max(created_at), max(updated_at)) FROM delivered_disbursements
)
SELECT disbursement_id, user_id, provider, status, status_group,
    ifnull(updated_at, created_at) AS last_change_at,
    date_sub('minute', last_change_at, (FROM clock)) AS stuck_minutes
FROM delivered_stg_disbursements
WHERE status_group IN ('IN_PROGRESS', 'ON_HOLD')
    AND last_change_at + INTERVAL 24 HOURS < (FROM clock)
