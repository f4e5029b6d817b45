SELECT * FROM (
    SELECT 'stg_payments', 'staging', count(*), NULL FROM stg_payments
    UNION ALL SELECT 'stg_receipts', 'staging', count(*), NULL FROM stg_receipts
    UNION ALL SELECT 'stg_disbursements', 'staging', count(*), NULL FROM stg_disbursements
    UNION ALL SELECT 'trf_payment_receipts', 'transformations', count(*), NULL
        FROM trf_payment_receipts
    UNION ALL SELECT 'trf_transfers', 'transformations', count(*), NULL FROM trf_transfers
    UNION ALL SELECT 'trf_user_activity', 'transformations', count(*), sum(lifetime_tpv_usd)
        FROM trf_user_activity
    UNION ALL SELECT 'dim_date', 'dim', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'dim_corridor', 'dim', count(*), NULL FROM dim_corridor
    UNION ALL SELECT 'dim_payment_method', 'dim', count(*), NULL FROM dim_payment_method
    UNION ALL SELECT 'dim_payment_status', 'dim', count(*), NULL FROM dim_payment_status
    UNION ALL SELECT 'dim_disbursement_status', 'dim', count(*), NULL FROM dim_disbursement_status
    UNION ALL SELECT 'dim_payout_provider', 'dim', count(*), NULL FROM dim_payout_provider
    UNION ALL SELECT 'dim_user', 'dim', count(*), sum(lifetime_tpv_usd) FROM dim_user
    UNION ALL SELECT 'fct_payments', 'fact', count(*), NULL FROM fct_payments
    UNION ALL SELECT 'fct_disbursements', 'fact', count(*), NULL FROM fct_disbursements
    UNION ALL SELECT 'fct_transfers', 'fact', count(*), NULL FROM fct_transfers
    UNION ALL SELECT 'mart_finance_daily', 'mart', count(*), sum(tpv_usd) FROM mart_finance_daily
    UNION ALL SELECT 'mart_payment_conversion', 'mart', count(*), NULL FROM mart_payment_conversion
    UNION ALL SELECT 'mart_payout_performance', 'mart', count(*), NULL FROM mart_payout_performance
    UNION ALL SELECT 'mart_user_cohorts', 'mart', count(*), sum(tpv_usd) FROM mart_user_cohorts
    UNION ALL SELECT 'mart_user_daily', 'mart', count(*), sum(tpv_usd) FROM mart_user_daily
    UNION ALL SELECT 'mart_risk', 'mart', count(*), NULL FROM mart_risk
    UNION ALL SELECT 'mart_data_quality', 'mart', count(*), NULL FROM mart_data_quality
    UNION ALL SELECT 'time_spine', 'semantic', count(*), NULL FROM calendar_days
) built(model, layer, row_count, tpv_usd)
