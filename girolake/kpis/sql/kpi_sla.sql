SELECT month, provider, disbursement_method, count(*) AS completed_count,
    count(minutes) AS timed_count, count(*) FILTER (minutes < 30) AS within_target_count,
    avg((minutes < 30)::INT) AS sla_compliance
FROM described_attempts
WHERE disbursement_status_group = 'COMPLETED'
GROUP BY ALL
