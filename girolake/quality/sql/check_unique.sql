SELECT model, column_name, 'error' AS severity, failures,
    if(failures = 0, 'PASS', 'ERROR') AS status
FROM (VALUES
    ('payments', 'id', (SELECT count(id) FROM (
        SELECT id FROM payments GROUP BY ALL HAVING count(*) > 1))),
    ('receipts', 'id', (SELECT count(id) FROM (
        SELECT id FROM receipts GROUP BY ALL HAVING count(*) > 1))),
    ('disbursements', 'id', (SELECT count(id) FROM (
        SELECT id FROM disbursements GROUP BY ALL HAVING count(*) > 1))),
    ('stg_payments', 'payment_id', (SELECT count(payment_id) FROM (
        SELECT payment_id FROM stg_payments GROUP BY ALL HAVING count(*) > 1))),
    ('trf_transfers', 'payment_id', (SELECT count(payment_id) FROM (
        SELECT payment_id FROM trf_transfers GROUP BY ALL HAVING count(*) > 1))),
    ('fct_payments', 'payment_id', (SELECT count(payment_id) FROM (
        SELECT payment_id FROM fct_payments GROUP BY ALL HAVING count(*) > 1))),
    ('fct_transfers', 'payment_id', (SELECT count(payment_id) FROM (
        SELECT payment_id FROM fct_transfers GROUP BY ALL HAVING count(*) > 1))),
    ('stg_receipts', 'receipt_id', (SELECT count(receipt_id) FROM (
        SELECT receipt_id FROM stg_receipts GROUP BY ALL HAVING count(*) > 1))),
    ('trf_payment_receipts', 'receipt_id', (SELECT count(receipt_id) FROM (
        SELECT receipt_id FROM trf_payment_receipts GROUP BY ALL HAVING count(*) > 1))),
    ('fct_disbursements', 'receipt_id', (SELECT count(receipt_id) FROM (
        SELECT receipt_id FROM fct_disbursements GROUP BY ALL HAVING count(*) > 1))),
    ('fct_transfers', 'receipt_id', (SELECT count(receipt_id) FROM (
        SELECT receipt_id FROM fct_transfers GROUP BY ALL HAVING count(*) > 1))),
    ('stg_disbursements', 'disbursement_id', (SELECT count(disbursement_id) FROM (
        SELECT disbursement_id FROM stg_disbursements GROUP BY ALL HAVING count(*) > 1))),
    ('stg_receipts', 'disbursement_id', (SELECT count(disbursement_id) FROM (
        SELECT disbursement_id FROM stg_receipts GROUP BY ALL HAVING count(*) > 1))),
    ('trf_payment_receipts', 'disbursement_id', (SELECT count(disbursement_id) FROM (
        SELECT disbursement_id FROM trf_payment_receipts GROUP BY ALL HAVING count(*) > 1))),
    ('fct_disbursements', 'disbursement_id', (SELECT count(disbursement_id) FROM (
        SELECT disbursement_id FROM fct_disbursements GROUP BY ALL HAVING count(*) > 1))),
    ('trf_user_activity', 'user_id', (SELECT count(user_id) FROM (
        SELECT user_id FROM trf_user_activity GROUP BY ALL HAVING count(*) > 1))),
    ('dim_user', 'user_id', (SELECT count(user_id) FROM (
        SELECT user_id FROM dim_user GROUP BY ALL HAVING count(*) > 1))),
    ('dim_date', 'date_key', (SELECT count(date_key) FROM (
        SELECT date_key FROM calendar_days GROUP BY ALL HAVING count(*) > 1))),
    ('dim_date', 'date_day', (SELECT count(date_day) FROM (
        SELECT date_day FROM calendar_days GROUP BY ALL HAVING count(*) > 1))),
    ('dim_corridor', 'corridor_key', (SELECT count(corridor_key) FROM (
        SELECT corridor_key FROM dim_corridor GROUP BY ALL HAVING count(*) > 1))),
    ('dim_payment_method', 'payment_method_key', (SELECT count(payment_method_key) FROM (
        SELECT payment_method_key FROM dim_payment_method GROUP BY ALL HAVING count(*) > 1))),
    ('dim_payment_method', 'payment_method', (SELECT count(payment_method) FROM (
        SELECT payment_method FROM dim_payment_method GROUP BY ALL HAVING count(*) > 1))),
    ('dim_payment_status', 'payment_status_key', (SELECT count(payment_status_key) FROM (
        SELECT payment_status_key FROM dim_payment_status GROUP BY ALL HAVING count(*) > 1))),
    ('dim_disbursement_status', 'disbursement_status_key',
        (SELECT count(disbursement_status_key) FROM (SELECT disbursement_status_key
         FROM dim_disbursement_status
         GROUP BY ALL HAVING count(*) > 1))),
    ('dim_payout_provider', 'payout_provider_key', (SELECT count(payout_provider_key) FROM (
        SELECT payout_provider_key FROM dim_payout_provider GROUP BY ALL HAVING count(*) > 1)))
) repeated(model, column_name, failures)
