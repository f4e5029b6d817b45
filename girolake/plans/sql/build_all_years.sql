WITH mart_rows(model, date_day, records, volume) AS (
    SELECT 'mart_finance_daily', date_day, count(*), sum(payment_amount_usd)
    FROM combined_described_transfers WHERE succeeded
    GROUP BY date_day, country_code, currency_code, payment_method
    UNION ALL
    SELECT 'mart_user_daily', date_day, count(*), sum(payment_amount_usd)
    FROM combined_described_transfers WHERE succeeded AND user_id IS NOT NULL
    GROUP BY date_day, user_id
    UNION ALL
    SELECT 'mart_payment_conversion', date_day, count(*), NULL
    FROM combined_described_payments
    GROUP BY date_day, payment_method
    UNION ALL
    SELECT 'mart_payout_performance', date_day, count(*), NULL
    FROM combined_described_attempts WHERE has_disbursement
    GROUP BY date_day, provider, country_code, currency_code
), listed AS (
    SELECT DISTINCT month_start_date AS month,
        unnest(['mart_finance_daily', 'mart_user_daily', 'mart_payment_conversion',
                'mart_payout_performance']) AS model
    FROM combined_dim_date_observed
)
SELECT model, month, count(records) AS row_count, ifnull(sum(records), 0)::BIGINT AS records_count,
    sum(volume) AS tpv_usd
FROM listed
LEFT JOIN (SELECT *, date_trunc('month', date_day)::DATE AS month FROM mart_rows)
    USING (model, month)
GROUP BY model, month
