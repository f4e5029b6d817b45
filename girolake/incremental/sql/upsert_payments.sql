SELECT DISTINCT ON (id) * EXCLUDE (extract_date),
    first(extract_date) OVER (PARTITION BY id ORDER BY extract_date NULLS FIRST)
        AS first_extract_date,
    extract_date AS version_extract_date
FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM payment_changes)
ORDER BY id, updated_at DESC, created_at DESC, amount DESC, currency DESC, user_id DESC,
    status DESC, detailed_status DESC, error_code DESC, reason DESC, type DESC, total_intents DESC,
    location_of_request_state_code DESC, has_dispute_chargeback DESC, extract_date NULLS FIRST
