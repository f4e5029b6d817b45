SELECT DISTINCT ON (p.id)
    p.id AS payment_id, p.user_id, p.amount AS amount_usd, upper(p.currency) AS currency,
    upper(p.status) AS status, upper(p.detailed_status) AS status_detail,
    upper(p.type) AS payment_method, p.total_intents,
    upper(p.location_of_request_state_code) AS request_state_code,
    p.has_dispute_chargeback, p.created_at, p.updated_at
FROM payments p
ORDER BY p.id, p.updated_at DESC, p.created_at DESC, p.amount DESC, p.currency DESC,
    p.user_id DESC, p.status DESC, p.detailed_status DESC, p.error_code DESC, p.reason DESC,
    p.type DESC, p.total_intents DESC, p.location_of_request_state_code DESC,
    p.has_dispute_chargeback DESC
