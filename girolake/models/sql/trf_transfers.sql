SELECT p.payment_id, p.user_id, p.status AS payment_status,
    p.status_detail AS payment_status_detail, p.payment_method, p.has_dispute_chargeback,
    p.created_at AS payment_created_at, p.updated_at AS payment_updated_at,
    a.receipt_id, a.disbursement_id, a.beneficiary_id, a.attempts_count,
    a.destination_country_code, a.destination_currency, a.exchange_rate,
    a.destination_amount_local, a.receipt_created_at, a.has_disbursement, a.disbursement_method,
    a.disbursement_status AS payout_status, a.disbursement_status_group AS payout_status_group,
    a.provider, a.payer_name, a.disbursement_updated_at, p.amount_usd AS payment_amount_usd,
    a.amount_charged_usd, a.fee_usd, a.promotion_amount_usd,
    (a.amount_charged_usd::DECIMAL(20, 2) + a.fee_usd)::DECIMAL(20, 2) AS expected_amount_usd,
    (p.amount_usd - expected_amount_usd)::DECIMAL(20, 2) AS amount_diff_usd,
    CASE payout_status_group WHEN 'COMPLETED' THEN a.disbursement_updated_at END
        AS payout_completed_at,
    (epoch_us(payout_completed_at) - epoch_us(p.created_at)) // 60000000 AS minutes_to_complete,
    amount_diff_usd NOT BETWEEN -0.005 AND 0.005 AS has_amount_mismatch,
    CASE WHEN has_amount_mismatch IS NOT FALSE THEN coalesce(
        if(p.amount_usd <= 0 OR a.amount_charged_usd < 0, 'NEGATIVE_OR_ZERO_AMOUNT', NULL),
        if(p.amount_usd > expected_amount_usd AND a.fee_usd = 0, 'FEE_NOT_RECORDED', NULL),
        if(p.amount_usd < expected_amount_usd, 'RECEIPT_HIGHER', 'OTHER'))
    END AS amount_mismatch_type
FROM stg_payments p
JOIN trf_payment_receipts a ON a.payment_id = p.payment_id AND a.is_last_attempt
