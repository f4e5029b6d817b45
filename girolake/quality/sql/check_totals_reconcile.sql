SELECT check_name, ifnull(a, 0)::DECIMAL(38, 2) AS actual, ifnull(e, 0)::DECIMAL(38, 2) AS expected,
    actual - expected AS difference, difference = 0 AS passed
FROM (VALUES
    ('transfers_tpv', (SELECT sum(payment_amount_usd) FROM fct_transfers),
        (SELECT sum(amount_usd) FROM fct_payments WHERE has_receipt)),
    ('finance_tpv', (SELECT sum(tpv_usd) FROM mart_finance_daily),
        (SELECT sum(payment_amount_usd) FROM fct_transfers WHERE is_successful_payment)),
    ('conversion_payments', (SELECT sum(payments_count)::BIGINT FROM mart_payment_conversion),
        (SELECT count(*) FROM fct_payments)),
    ('risk_payments', (SELECT sum(payments_count)::BIGINT FROM mart_risk),
        (SELECT count(*) FROM fct_payments)),
    ('payout_attempts', (SELECT sum(attempts_count)::BIGINT FROM mart_payout_performance),
        (SELECT count(*) FROM fct_disbursements)),
    ('cohort_month_zero',
        (SELECT sum(active_users)::BIGINT FROM mart_user_cohorts WHERE months_since_cohort = 0),
        (SELECT sum(cohort_users)::BIGINT FROM mart_user_cohorts WHERE months_since_cohort = 0))
) totals(check_name, a, e)
