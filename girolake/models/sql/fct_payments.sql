SELECT payment_id, user_id, strftime(date_day, '%Y%m%d')::BIGINT AS payment_created_date_key,
    payment_method_key, payment_status_key, amount_usd, status AS payment_status,
    status = 'SUCCESSFUL' AS is_successful, status = 'REFUNDED' AS is_refunded,
    status = 'FAILED' AS is_failed, has_dispute_chargeback IS TRUE AS has_dispute_chargeback,
    request_state_code, total_intents, attempts > 0 AS has_receipt,
    attempts AS payout_attempts_count,
    CASE WHEN attempts > 0 THEN false ELSE is_successful END AS is_payout_not_created,
    created_at, updated_at
FROM (SELECT *,
          (SELECT count(*) FROM stg_receipts r WHERE r.payment_id = p.payment_id) AS attempts
      FROM described_payments p)
