-- All metrics of payout attempts, by provider, by paying institution and by month.
SELECT provider, payer_name, month, count(*) AS payout_attempts,
    count(*) FILTER (outcome = 'COMPLETED') AS completed_attempts,
    count(*) FILTER (outcome = 'FAILED') AS failed_attempts,
    count(*) FILTER (outcome IN ('IN_PROGRESS', 'ON_HOLD')) AS stuck_attempts,
    count(*) FILTER (attempt_number >= 2) AS retry_attempts,
    completed_attempts / payout_attempts AS completion_rate,
    failed_attempts / payout_attempts AS payout_failure_rate,
    stuck_attempts / payout_attempts AS stuck_rate, retry_attempts / payout_attempts AS retry_rate,
    count(took) AS minutes_completed_count, ifnull(sum(took), 0)::BIGINT AS minutes_completed_sum,
    avg(took) AS avg_minutes_to_complete,
    quantile_disc(took, 0.5)::DOUBLE AS median_minutes_to_complete
FROM (
    SELECT *, disbursement_status_group AS outcome, if(outcome = 'COMPLETED', minutes, NULL) AS took
    FROM described_attempts WHERE has_disbursement
)
GROUP BY GROUPING SETS (provider, payer_name, month)
