SELECT payer_name, payout_attempts, failed_attempts, payout_failure_rate
FROM payout_metrics
WHERE payer_name IS NOT NULL
