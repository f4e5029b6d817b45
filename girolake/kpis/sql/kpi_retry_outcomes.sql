SELECT before.provider AS failed_provider,
    if(has_disbursement, provider != before.provider, NULL) AS is_rerouted,
    count(*) AS retries_count, count(*) FILTER (outcome = 'COMPLETED') AS completed_count,
    completed_count / retries_count AS completion_rate,
    avg(date_sub('minute', before.issued, receipt_created_at)) AS avg_minutes_to_retry
FROM (
    SELECT *, disbursement_status_group AS outcome,
        lag({'provider': provider, 'outcome': outcome, 'issued': receipt_created_at})
            OVER (PARTITION BY payment_id ORDER BY attempt_number) AS before
    FROM described_attempts
)
WHERE payment_id IS NOT NULL AND before.outcome = 'FAILED'
GROUP BY ALL
