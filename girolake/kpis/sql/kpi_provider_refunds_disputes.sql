SELECT ifnull(provider, 'UNKNOWN') AS provider, count(*) AS transfers_count,
    count(*) FILTER (payout_status_group = 'COMPLETED') AS completed_count,
    count(*) FILTER (payout_status_group = 'CANCELLED') AS cancelled_count,
    count(*) FILTER (payment_status = 'SUCCESSFUL') AS successful_count,
    count(*) FILTER (payment_status = 'REFUNDED') AS refunded_count,
    count(*) FILTER (payout_status_group = 'CANCELLED' AND payment_status = 'REFUNDED')
        AS cancelled_and_refunded_count,
    count(*) FILTER (has_dispute_chargeback) AS disputed_count,
    completed_count / transfers_count AS completion_rate,
    refunded_count / nullif(successful_count + refunded_count, 0) AS refund_rate,
    disputed_count / nullif(successful_count, 0) AS dispute_rate
FROM trf_transfers
WHERE has_disbursement
GROUP BY 1
