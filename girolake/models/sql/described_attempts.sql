SELECT a.* EXCLUDE (provider, payer_name, disbursement_method), c.*, v.*,
    s.disbursement_status_key, a.disbursement_created_at::DATE AS date_day,
    date_trunc('month', a.disbursement_created_at)::DATE AS month,
    CASE WHEN a.disbursement_updated_at >= a.disbursement_created_at
        THEN date_sub('minute', a.disbursement_created_at, a.disbursement_updated_at)
    END AS minutes
FROM trf_payment_receipts a
JOIN dim_corridor c ON c.country_code IS NOT DISTINCT FROM a.destination_country_code
    AND c.currency_code IS NOT DISTINCT FROM a.destination_currency
LEFT JOIN dim_payout_provider v ON a.has_disbursement
    AND v.provider = ifnull(a.provider, 'UNKNOWN')
    AND v.payer_name = ifnull(a.payer_name, 'UNKNOWN')
    AND v.disbursement_method = ifnull(a.disbursement_method, 'UNKNOWN')
LEFT JOIN dim_disbursement_status s ON a.has_disbursement
    AND s.disbursement_status = ifnull(a.disbursement_status, 'UNKNOWN')
