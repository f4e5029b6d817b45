SELECT *, sum(tpv_usd) OVER (PARTITION BY month, dimension) AS month_tpv_usd,
    tpv_usd / nullif(month_tpv_usd, 0) AS tpv_share
FROM (
    SELECT date_trunc('month', date_day)::DATE AS month, dimension, member,
        sum(transfers_count)::BIGINT AS transfers_count, sum(ifnull(tpv_usd, 0)) AS tpv_usd
    FROM (SELECT *, unnest(['corridor', 'method']) AS dimension,
              unnest([corridor_name, payment_method]) AS member
          FROM mart_finance_daily)
    GROUP BY ALL
)
