SELECT t.* EXCLUDE (payment_method), p.payment_method, p.payment_method_category,
    p.payment_method_key, p.payment_status_key, p.date_day, p.month,
    a.corridor_key, a.corridor_name, a.country_code, a.country_name, a.subregion,
    a.currency_code, a.payout_provider_key, a.disbursement_status_key,
    t.payment_status = 'SUCCESSFUL' AS succeeded
FROM trf_transfers t
JOIN described_payments p ON p.payment_id = t.payment_id
JOIN described_attempts a ON a.receipt_id = t.receipt_id
