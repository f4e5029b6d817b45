WITH missing AS (
    SELECT 'payments' AS model, count(*) - count(COLUMNS('^(id)$')) FROM payments
    UNION ALL BY NAME
    SELECT 'receipts' AS model, count(*) - count(COLUMNS('^(id)$')) FROM receipts
    UNION ALL BY NAME
    SELECT 'disbursements' AS model, count(*) - count(COLUMNS('^(id)$')) FROM disbursements
    UNION ALL BY NAME
    SELECT 'stg_payments' AS model, count(*) - count(COLUMNS(
        '^(payment_id|user_id|amount_usd|currency|status|has_dispute_chargeback|created_at)$'))
    FROM stg_payments
    UNION ALL BY NAME
    SELECT 'stg_receipts' AS model, count(*) - count(COLUMNS(*)) FROM stg_receipts
    UNION ALL BY NAME
    SELECT 'stg_disbursements' AS model, count(*) - count(COLUMNS(
        * EXCLUDE (raw_status, provider_status, destination_currency, updated_at)))
    FROM stg_disbursements
    UNION ALL BY NAME
    SELECT 'trf_payment_receipts' AS model, count(*) - count(COLUMNS(
        '^(receipt_id|payment_id|disbursement_id|attempt_number)$')) FROM trf_payment_receipts
    UNION ALL BY NAME
    SELECT 'trf_transfers' AS model, count(*) - count(COLUMNS(
        '^(payment_id|user_id|attempts_count|has_amount_mismatch)$')) FROM trf_transfers
    UNION ALL BY NAME
    SELECT 'trf_user_activity' AS model, count(*) - count(COLUMNS(
        '^(user_id|first_payment_at)$')) FROM trf_user_activity
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, count(*) - count(COLUMNS(*)) FROM calendar_days
    UNION ALL BY NAME
    SELECT 'dim_corridor' AS model, count(*) - count(COLUMNS('_key$|_code$')) FROM dim_corridor
    UNION ALL BY NAME
    SELECT 'dim_payment_method' AS model, count(*) - count(COLUMNS(
        '_key$|_method$')) FROM dim_payment_method
    UNION ALL BY NAME
    SELECT 'dim_payment_status' AS model, count(*) - count(COLUMNS(
        * EXCLUDE (failure_category))) FROM dim_payment_status
    UNION ALL BY NAME
    SELECT 'dim_disbursement_status' AS model, count(*) - count(COLUMNS(
        '^disbursement_status')) FROM dim_disbursement_status
    UNION ALL BY NAME
    SELECT 'dim_payout_provider' AS model, count(*) - count(COLUMNS(
        * EXCLUDE (disbursement_method))) FROM dim_payout_provider
    UNION ALL BY NAME
    SELECT 'dim_user' AS model, count(*) - count(COLUMNS('^(user_id)$')) FROM dim_user
    UNION ALL BY NAME
    SELECT 'fct_payments' AS model, count(*) - count(COLUMNS('_id$|_key$')) FROM fct_payments
    UNION ALL BY NAME
    SELECT 'fct_disbursements' AS model, count(*) - count(COLUMNS(
        '_id$|_key$')) FROM fct_disbursements
    UNION ALL BY NAME
    SELECT 'fct_transfers' AS model, count(*) - count(COLUMNS(
        '_id$|^(payment|receipt|corridor).*_key$')) FROM fct_transfers
    UNION ALL BY NAME
    SELECT 'mart_finance_daily' AS model, count(*) - count(COLUMNS(
        '^(date_day|corridor_name|payment_method)$')) FROM mart_finance_daily
    UNION ALL BY NAME
    SELECT 'mart_payment_conversion' AS model, count(*) - count(COLUMNS(
        '^(date_day|payment_method)$')) FROM mart_payment_conversion
    UNION ALL BY NAME
    SELECT 'mart_payout_performance' AS model, count(*) - count(COLUMNS(
        '^(date_day|provider|corridor_name)$')) FROM mart_payout_performance
    UNION ALL BY NAME
    SELECT 'mart_user_cohorts' AS model, count(*) - count(COLUMNS(
        '^(cohort_month|activity_month)$')) FROM mart_user_cohorts
    UNION ALL BY NAME
    SELECT 'mart_user_daily' AS model, count(*) - count(COLUMNS(
        '^(user_id|date_day)$')) FROM mart_user_daily
    UNION ALL BY NAME
    SELECT 'mart_risk' AS model, count(*) - count(COLUMNS(
        '^(payment_month|payment_method)$')) FROM mart_risk
    UNION ALL BY NAME
    SELECT 'mart_data_quality' AS model, count(*) - count(COLUMNS(
        '^(month|check_name|issue_type)$')) FROM mart_data_quality
)
SELECT model, column_name,
    if(model = 'stg_disbursements' AND column_name IN ('amount_local', 'destination_country_code'),
       'warn', 'error') AS severity,
    failures, if(failures = 0, 'PASS', upper(severity)) AS status
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
