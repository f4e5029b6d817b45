SELECT model, column_name, ifnull(len([r FOR r IN rates IF r < 0 OR r > 1]), 0) AS failures,
    list_min(rates) AS min_rate, list_max(rates) AS max_rate,
    if(failures = 0, 'PASS', 'ERROR') AS status
FROM (VALUES
    ('mart_finance_daily', 'take_rate', (SELECT list(take_rate) FROM mart_finance_daily)),
    ('mart_payment_conversion', 'success_rate',
        (SELECT list(success_rate) FROM mart_payment_conversion)),
    ('mart_payment_conversion', 'refund_rate',
        (SELECT list(refund_rate) FROM mart_payment_conversion)),
    ('mart_payout_performance', 'completion_rate',
        (SELECT list(completion_rate) FROM mart_payout_performance)),
    ('mart_payout_performance', 'retry_rate',
        (SELECT list(retry_rate) FROM mart_payout_performance)),
    ('mart_user_cohorts', 'retention_rate', (SELECT list(retention_rate) FROM mart_user_cohorts)),
    ('mart_risk', 'dispute_rate', (SELECT list(dispute_rate) FROM mart_risk)),
    ('mart_risk', 'refund_rate', (SELECT list(refund_rate) FROM mart_risk)),
    ('mart_risk', 'fraud_failure_rate', (SELECT list(fraud_failure_rate) FROM mart_risk)),
    ('mart_data_quality', 'affected_pct', (SELECT list(affected_pct) FROM mart_data_quality))
) examined(model, column_name, rates)
