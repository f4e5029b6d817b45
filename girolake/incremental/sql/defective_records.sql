SELECT 'AMOUNT_MISMATCH' AS name, payment_id AS id
FROM delivered_fct_transfers WHERE has_amount_mismatch
UNION ALL SELECT 'RECEIPT_WITHOUT_DISBURSEMENT', payment_id
FROM delivered_fct_transfers WHERE NOT has_disbursement
UNION ALL SELECT 'FAILED_PAYMENT_WITH_RECEIPT', payment_id
FROM delivered_fct_transfers WHERE payment_status = 'FAILED'
UNION ALL SELECT 'SUCCESSFUL_PAYMENT_WITHOUT_RECEIPT', payment_id
FROM delivered_fct_payments WHERE is_payout_not_created
UNION ALL SELECT 'DISBURSEMENT_TIMESTAMPS', receipt_id
FROM delivered_fct_disbursements WHERE updated_at IS NULL OR updated_at < created_at
