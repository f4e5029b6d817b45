SELECT file_name, line_no, f[1].text AS id, f[2].text AS user_id, f[3].text AS type,
    f[4].text AS status, f[5].text AS raw_status, f[6].text AS provider_status,
    f[7].money AS amount, f[8].text AS disbursement_provider, f[9].text AS payer_destination_name,
    f[10].text AS destination_country, f[11].text AS destination_currency,
    f[12].instant AS created_at, f[13].instant AS updated_at
FROM split_lines
WHERE source_table = 'disbursements' AND len(f) = 13 AND id IS NOT NULL
    AND (f[7].text IS NULL OR amount IS NOT NULL)
    AND (f[12].text IS NULL OR created_at IS NOT NULL)
    AND (f[13].text IS NULL OR updated_at IS NOT NULL)
