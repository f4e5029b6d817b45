WITH new_keys AS (
    UNPIVOT (
        SELECT 'fct_payments' AS model, COLUMNS('^user_id$|_key$')::VARCHAR
        FROM delivered_fct_payments
        UNION ALL BY NAME
        SELECT 'fct_disbursements' AS model, COLUMNS('^user_id$|_key$')::VARCHAR
        FROM delivered_fct_disbursements
        UNION ALL BY NAME
        SELECT 'fct_transfers' AS model, COLUMNS('^user_id$|_key$')::VARCHAR
        FROM delivered_fct_transfers
    ) ON * EXCLUDE (model) INTO NAME column_name VALUE member
), old_members(column_name, member) AS (
    SELECT 'user_id', user_id FROM dim_user
    UNION ALL SELECT 'corridor_key', corridor_key FROM dim_corridor
    UNION ALL SELECT 'payment_method_key', payment_method_key FROM dim_payment_method
    UNION ALL SELECT 'payment_status_key', payment_status_key FROM dim_payment_status
    UNION ALL SELECT 'payout_provider_key', payout_provider_key FROM dim_payout_provider
    UNION ALL SELECT 'disbursement_status_key', disbursement_status_key FROM dim_disbursement_status
), orphans AS (
    SELECT model, column_name, count(*) AS orphaned
    FROM new_keys ANTI JOIN old_members USING (column_name, member)
    GROUP BY ALL
), outcomes(test_name, model, column_name, failures) AS (
    SELECT 'not_null', model, column_name, failures FROM delivered_check_not_null
    UNION ALL SELECT 'unique', model, column_name, failures FROM delivered_check_unique
    UNION ALL SELECT 'relationships', model, column_name,
        if(parent_model IN ('dim_date', 'fct_payments'), failures, ifnull(orphaned, 0))
        FROM delivered_check_relationships LEFT JOIN orphans USING (model, column_name)
    UNION ALL SELECT check_name, 'fct_transfers', '*', (NOT passed)::BIGINT
        FROM delivered_check_totals_reconcile WHERE check_name = 'transfers_tpv'
), sizes(model, row_count) AS (
    SELECT 'fct_payments', count(*) FROM delivered_fct_payments
    UNION ALL SELECT 'fct_disbursements', count(*) FROM delivered_fct_disbursements
    UNION ALL SELECT 'fct_transfers', count(*) FROM delivered_fct_transfers
)
SELECT test_name, model, column_name, row_count, failures,
    if(failures = 0, 'PASS', 'ERROR') AS status
FROM outcomes JOIN sizes USING (model)
