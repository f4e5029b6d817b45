SELECT place AS country_name, transfers_count, retried_transfers, transfer_retry_rate,
    completed_payout_transfers, minutes_to_complete_sum, avg_minutes_payment_to_payout
FROM transfer_metrics
WHERE level = 'country'
