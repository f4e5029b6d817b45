SELECT file_name, line_no, f[1].text AS id, f[2].text AS destination_country_code,
    f[3].text AS destination_currency, f[4].money AS amount_charged, f[5].money AS fee,
    f[6].rate AS exchange_rate, f[7].money AS promotion_amount, f[8].money AS destination_amount,
    f[9].text AS user_id, f[10].text AS payment_id, f[11].text AS disbursement_id,
    f[12].text AS beneficiary_id, f[13].instant AS created_at
FROM split_lines
WHERE source_table = 'receipts' AND len(f) = 13 AND id IS NOT NULL
    AND (f[4].text IS NULL OR amount_charged IS NOT NULL)
    AND (f[5].text IS NULL OR fee IS NOT NULL)
    AND (f[6].text IS NULL OR exchange_rate IS NOT NULL)
    AND (f[7].text IS NULL OR promotion_amount IS NOT NULL)
    AND (f[8].text IS NULL OR destination_amount IS NOT NULL)
    AND (f[13].text IS NULL OR created_at IS NOT NULL)
