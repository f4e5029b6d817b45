SELECT p.month, p.payment_method,
    ifnull(sum(amount_usd) FILTER (status IS DISTINCT FROM 'SUCCESSFUL'), 0) AS failed_amount_usd,
    ifnull(sum(amount_usd) FILTER (p.has_dispute_chargeback), 0) AS disputed_amount_usd,
    ifnull(sum(promotion_amount_usd) FILTER (p.has_dispute_chargeback), 0)
        AS disputed_promotion_usd,
    disputed_amount_usd + disputed_promotion_usd AS loss_exposure_usd,
    ifnull(sum(abs(amount_diff_usd)), 0) AS mismatch_usd,
    failed_amount_usd + loss_exposure_usd + mismatch_usd AS total_at_risk_usd
FROM described_payments p
LEFT JOIN trf_transfers USING (payment_id)
GROUP BY p.month, p.payment_method
