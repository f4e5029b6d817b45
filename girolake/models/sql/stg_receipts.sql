SELECT DISTINCT ON (r.id)
    r.id AS receipt_id, r.user_id, r.payment_id, r.disbursement_id, r.beneficiary_id,
    upper(r.destination_country_code) AS destination_country_code,
    upper(r.destination_currency) AS destination_currency,
    r.amount_charged AS amount_charged_usd, r.fee AS fee_usd, r.exchange_rate,
    r.promotion_amount AS promotion_amount_usd,
    r.destination_amount AS destination_amount_local, r.created_at
FROM receipts r
ORDER BY r.id, r.created_at DESC, r.destination_country_code DESC, r.destination_currency DESC,
    r.amount_charged DESC, r.fee DESC, r.exchange_rate DESC, r.promotion_amount DESC,
    r.destination_amount DESC, r.user_id DESC, r.payment_id DESC, r.disbursement_id DESC,
    r.beneficiary_id DESC
