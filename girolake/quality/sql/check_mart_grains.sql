SELECT model, ifnull(size, 0)::BIGINT AS row_count, failures,
    if(failures = 0, 'PASS', 'ERROR') AS status
FROM (
    SELECT 'mart_finance_daily', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_finance_daily
        GROUP BY date_day, corridor_name, payment_method)
    UNION ALL
    SELECT 'mart_payment_conversion', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_payment_conversion GROUP BY date_day, payment_method)
    UNION ALL
    SELECT 'mart_payout_performance', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_payout_performance
        GROUP BY date_day, provider, corridor_name)
    UNION ALL
    SELECT 'mart_user_cohorts', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_user_cohorts GROUP BY cohort_month, activity_month)
    UNION ALL
    SELECT 'mart_user_daily', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_user_daily GROUP BY user_id, date_day)
    UNION ALL
    SELECT 'mart_risk', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_risk GROUP BY payment_month, payment_method)
    UNION ALL
    SELECT 'mart_data_quality', sum(n), count(*) FILTER (n > 1) FROM (
        SELECT count(*) AS n FROM mart_data_quality GROUP BY month, check_name, issue_type)
) examined(model, size, failures)
