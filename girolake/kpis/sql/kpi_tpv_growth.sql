WITH periods AS (
    SELECT grain, date_trunc(grain, date_day)::DATE AS period_start, count(*) AS transfers_count,
        sum(ifnull(payment_amount_usd, 0)) AS tpv_usd
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM described_transfers)
    WHERE succeeded AND date_day IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, past.transfers_count AS previous_transfers_count, past.tpv_usd AS previous_tpv_usd,
    (now.transfers_count - past.transfers_count) / past.transfers_count AS transfers_growth,
    (now.tpv_usd - past.tpv_usd) / nullif(past.tpv_usd, 0) AS tpv_growth
FROM periods now
LEFT JOIN periods past ON past.grain = now.grain
    AND past.period_start + ('1 ' || past.grain)::INTERVAL = now.period_start
