SELECT id AS disbursement_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
    valid_to IS NULL AS is_current, upper(d.status) AS status,
    ifnull(meaning, 'UNMAPPED') AS status_group, disbursement_provider AS provider
FROM (
    SELECT DISTINCT ON (id, updated_at) * FROM delivered_disbursements
    WHERE updated_at IS NOT NULL
    ORDER BY created_at DESC, user_id DESC, type DESC, status DESC, raw_status DESC,
        provider_status DESC, amount DESC, disbursement_provider DESC
) d
LEFT JOIN payout_status_groups ON word = upper(d.status)
