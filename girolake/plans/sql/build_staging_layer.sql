SELECT test_name, model, column_name, severity, failures,
    if(failures = 0, 'PASS', upper(severity)) AS status
FROM (
    SELECT 'not_null' AS test_name, model, column_name, severity, failures FROM check_not_null
    UNION ALL SELECT 'unique', model, column_name, severity, failures FROM check_unique
    UNION ALL SELECT 'accepted_values', model, column_name, severity, failures
        FROM check_accepted_values
    UNION ALL SELECT 'relationships', model, column_name, severity, failures
        FROM check_relationships
    UNION ALL SELECT 'payments_amount_non_negative', 'stg_payments', '*', 'warn', count(*)
        FROM check_amounts_valid WHERE test_name = 'payments_amount_non_negative'
    UNION ALL SELECT 'receipts_amounts_valid', 'stg_receipts', '*', 'warn', count(*)
        FROM check_amounts_valid WHERE test_name = 'receipts_amounts_valid'
    UNION ALL SELECT 'payment_amount_matches_receipt', 'stg_payments', '*', 'warn', count(*)
        FROM check_payment_amounts
)
WHERE model LIKE 'stg%'
