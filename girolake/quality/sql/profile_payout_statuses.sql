SELECT ifnull(provider, 'UNKNOWN') AS provider, status, raw_status, status_group,
    ifnull(meaning, 'UNMAPPED') AS raw_status_group,
    (nullif(status_group, 'UNMAPPED') != meaning) IS TRUE AS is_conflict,
    count(*) AS attempts_count, min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
FROM stg_disbursements
LEFT JOIN payout_status_groups ON word = raw_status
GROUP BY ALL
