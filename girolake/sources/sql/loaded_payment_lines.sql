SELECT file_name, line_no, f[1].text AS id, f[2].money AS amount, f[3].text AS currency,
    f[4].text AS user_id, f[5].text AS status, f[6].text AS detailed_status,
    f[7].text AS error_code, f[8].text AS reason, f[9].text AS type, f[10].whole AS total_intents,
    f[11].text AS location_of_request_state_code, f[12].flag AS has_dispute_chargeback,
    f[13].instant AS created_at, f[14].instant AS updated_at
FROM split_lines
WHERE source_table = 'payments' AND len(f) = 14 AND id IS NOT NULL
    AND (f[2].text IS NULL OR amount IS NOT NULL)
    AND (f[10].text IS NULL OR total_intents IS NOT NULL)
    AND (f[12].text IS NULL OR has_dispute_chargeback IS NOT NULL)
    AND (f[13].text IS NULL OR created_at IS NOT NULL)
    AND (f[14].text IS NULL OR updated_at IS NOT NULL)
