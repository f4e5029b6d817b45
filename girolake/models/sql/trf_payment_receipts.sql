SELECT r.receipt_id, r.payment_id, r.disbursement_id, r.user_id, r.beneficiary_id,
    row_number() OVER (same_payment ORDER BY r.created_at NULLS FIRST, r.receipt_id)
        AS attempt_number,
    count(*) OVER same_payment AS attempts_count,
    attempts_count = attempt_number AS is_last_attempt,
    r.destination_country_code, r.destination_currency, r.amount_charged_usd, r.fee_usd,
    r.exchange_rate, r.promotion_amount_usd, r.destination_amount_local,
    r.created_at AS receipt_created_at, d.status_group IS NOT NULL AS has_disbursement,
    d.disbursement_method, d.status AS disbursement_status,
    d.status_group AS disbursement_status_group, d.provider, d.payer_name,
    d.amount_local AS disbursement_amount_local, d.created_at AS disbursement_created_at,
    d.updated_at AS disbursement_updated_at
FROM stg_receipts r
LEFT JOIN stg_disbursements d USING (disbursement_id)
WINDOW same_payment AS (PARTITION BY r.payment_id)
