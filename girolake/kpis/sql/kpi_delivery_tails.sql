SELECT provider, corridor_name, count(*) AS completed_count,
    quantile_disc(minutes, 0.5) AS p50_minutes, quantile_disc(minutes, 0.9) AS p90_minutes,
    quantile_disc(minutes, 0.95) AS p95_minutes, max(minutes) AS max_minutes
FROM described_attempts
WHERE disbursement_status_group = 'COMPLETED' AND minutes IS NOT NULL
GROUP BY ALL
