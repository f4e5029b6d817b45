SELECT payment_id, p.user_id, p.amount_usd, p.created_at, min(r.created_at) AS first_receipt_at,
    if(first_receipt_at IS NULL, 'MISSING', 'LATE') AS alert_type
FROM stg_payments p
LEFT JOIN stg_receipts r USING (payment_id)
WHERE p.status = 'SUCCESSFUL' AND p.created_at + INTERVAL 1 HOUR
    < greatest((SELECT max(created_at) FROM payments), (SELECT max(created_at) FROM receipts))
GROUP BY payment_id, p.user_id, p.amount_usd, p.created_at
HAVING first_receipt_at IS NULL OR first_receipt_at > p.created_at + INTERVAL 1 HOUR
