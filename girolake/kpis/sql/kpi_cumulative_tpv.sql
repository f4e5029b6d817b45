SELECT date_day, country_name, sum(volume) AS tpv_usd,
    sum(sum(volume)) OVER (PARTITION BY country_name, month(date_day) ORDER BY date_day)
        AS month_to_date_tpv_usd,
    sum(sum(volume)) OVER (PARTITION BY country_name ORDER BY date_day) AS cumulative_tpv_usd
FROM (
    SELECT date_day, country_name, tpv_usd AS volume FROM mart_finance_daily
    UNION ALL
    SELECT unnest((SELECT list(date_day) FROM calendar_days)), country_name, 0
    FROM (SELECT DISTINCT country_name FROM mart_finance_daily)
)
GROUP BY date_day, country_name
