SELECT model, column_name, parent_model,
    if(parent_model = 'stg_disbursements', 'warn', 'error') AS severity,
    failures, if(failures = 0, 'PASS', upper(severity)) AS status
FROM (VALUES
    ('stg_receipts', 'payment_id', 'stg_payments', (
        SELECT count(payment_id) FROM stg_receipts
        ANTI JOIN stg_payments USING (payment_id))),
    ('stg_receipts', 'disbursement_id', 'stg_disbursements', (
        SELECT count(disbursement_id) FROM stg_receipts
        ANTI JOIN stg_disbursements USING (disbursement_id))),
    ('fct_payments', 'user_id', 'dim_user', (
        SELECT count(user_id) FROM fct_payments
        ANTI JOIN dim_user USING (user_id))),
    ('fct_payments', 'payment_created_date_key', 'dim_date', (
        SELECT count(payment_created_date_key) FROM fct_payments
        ANTI JOIN calendar_days ON payment_created_date_key = date_key)),
    ('fct_payments', 'payment_method_key', 'dim_payment_method', (
        SELECT count(payment_method_key) FROM fct_payments
        ANTI JOIN dim_payment_method USING (payment_method_key))),
    ('fct_payments', 'payment_status_key', 'dim_payment_status', (
        SELECT count(payment_status_key) FROM fct_payments
        ANTI JOIN dim_payment_status USING (payment_status_key))),
    ('fct_disbursements', 'payment_id', 'fct_payments', (
        SELECT count(payment_id) FROM fct_disbursements
        ANTI JOIN fct_payments USING (payment_id))),
    ('fct_disbursements', 'user_id', 'dim_user', (
        SELECT count(user_id) FROM fct_disbursements
        ANTI JOIN dim_user USING (user_id))),
    ('fct_disbursements', 'disbursement_created_date_key', 'dim_date', (
        SELECT count(disbursement_created_date_key) FROM fct_disbursements
        ANTI JOIN calendar_days ON disbursement_created_date_key = date_key)),
    ('fct_disbursements', 'corridor_key', 'dim_corridor', (
        SELECT count(corridor_key) FROM fct_disbursements
        ANTI JOIN dim_corridor USING (corridor_key))),
    ('fct_disbursements', 'payout_provider_key', 'dim_payout_provider', (
        SELECT count(payout_provider_key) FROM fct_disbursements
        ANTI JOIN dim_payout_provider USING (payout_provider_key))),
    ('fct_disbursements', 'disbursement_status_key', 'dim_disbursement_status', (
        SELECT count(disbursement_status_key) FROM fct_disbursements
        ANTI JOIN dim_disbursement_status USING (disbursement_status_key))),
    ('fct_transfers', 'payment_id', 'fct_payments', (
        SELECT count(payment_id) FROM fct_transfers
        ANTI JOIN fct_payments USING (payment_id))),
    ('fct_transfers', 'user_id', 'dim_user', (
        SELECT count(user_id) FROM fct_transfers
        ANTI JOIN dim_user USING (user_id))),
    ('fct_transfers', 'payment_created_date_key', 'dim_date', (
        SELECT count(payment_created_date_key) FROM fct_transfers
        ANTI JOIN calendar_days ON payment_created_date_key = date_key)),
    ('fct_transfers', 'receipt_created_date_key', 'dim_date', (
        SELECT count(receipt_created_date_key) FROM fct_transfers
        ANTI JOIN calendar_days ON receipt_created_date_key = date_key)),
    ('fct_transfers', 'payout_completed_date_key', 'dim_date', (
        SELECT count(payout_completed_date_key) FROM fct_transfers
        ANTI JOIN calendar_days ON payout_completed_date_key = date_key)),
    ('fct_transfers', 'corridor_key', 'dim_corridor', (
        SELECT count(corridor_key) FROM fct_transfers
        ANTI JOIN dim_corridor USING (corridor_key))),
    ('fct_transfers', 'payment_method_key', 'dim_payment_method', (
        SELECT count(payment_method_key) FROM fct_transfers
        ANTI JOIN dim_payment_method USING (payment_method_key))),
    ('fct_transfers', 'payment_status_key', 'dim_payment_status', (
        SELECT count(payment_status_key) FROM fct_transfers
        ANTI JOIN dim_payment_status USING (payment_status_key))),
    ('fct_transfers', 'payout_provider_key', 'dim_payout_provider', (
        SELECT count(payout_provider_key) FROM fct_transfers
        ANTI JOIN dim_payout_provider USING (payout_provider_key))),
    ('fct_transfers', 'disbursement_status_key', 'dim_disbursement_status', (
        SELECT count(disbursement_status_key) FROM fct_transfers
        ANTI JOIN dim_disbursement_status USING (disbursement_status_key)))
) orphaned(model, column_name, parent_model, failures)
