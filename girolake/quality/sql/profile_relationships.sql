WITH linked AS (
    SELECT r.*, p.payment_id IS NOT NULL AS has_payment, p.user_id AS payer, p.created_at AS paid,
        d.disbursement_id IS NOT NULL AS has_payout, d.user_id AS sender, d.created_at AS sent
    FROM stg_receipts r
    LEFT JOIN stg_payments p ON p.payment_id = r.payment_id
    LEFT JOIN stg_disbursements d ON d.disbursement_id = r.disbursement_id
), named AS (
    SELECT *, (SELECT count(*) FROM stg_receipts r WHERE r.disbursement_id = d.disbursement_id) AS n
    FROM stg_disbursements d
)
SELECT 'surplus_payment_rows' AS check_name, count(*) - count(DISTINCT id) AS affected FROM payments
UNION ALL SELECT 'surplus_receipt_rows', count(*) - count(DISTINCT id) FROM receipts
UNION ALL SELECT 'surplus_disbursement_rows', count(*) - count(DISTINCT id) FROM disbursements
UNION ALL SELECT 'receipt_null_link', count(*) - count(payment_id || disbursement_id) FROM linked
UNION ALL SELECT 'receipt_missing_payment', count(payment_id) FROM linked WHERE NOT has_payment
UNION ALL SELECT 'receipt_missing_disbursement', count(disbursement_id)
    FROM linked WHERE NOT has_payout
UNION ALL SELECT 'payment_user_differs', count(*) FROM linked WHERE payer != user_id
UNION ALL SELECT 'disbursement_user_differs', count(*) FROM linked WHERE sender != user_id
UNION ALL SELECT 'receipt_before_payment', count(*) FROM linked WHERE created_at < paid
UNION ALL SELECT 'disbursement_before_receipt', count(*)
    FROM linked WHERE sent < created_at - INTERVAL 60 SECONDS
UNION ALL SELECT 'disbursement_without_receipt', count(*) FROM named WHERE n = 0
UNION ALL SELECT 'disbursement_with_many_receipts', count(*) FROM named WHERE n > 1
UNION ALL SELECT 'disbursement_updated_null', count(*) FROM named WHERE updated_at IS NULL
UNION ALL SELECT 'disbursement_updated_before_created', count(*)
    FROM named WHERE updated_at < created_at
UNION ALL SELECT 'beneficiary_with_many_users', count(beneficiary_id)
    FROM (SELECT beneficiary_id FROM stg_receipts GROUP BY ALL HAVING count(DISTINCT user_id) > 1)
