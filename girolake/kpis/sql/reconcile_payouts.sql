WITH attempted AS (
    SELECT payment_id, count(*) AS attempts,
        count(DISTINCT disbursement_id) FILTER (disbursement_status_group = 'COMPLETED') AS paid,
        max(disbursement_status_group) FILTER (is_last_attempt) AS payout_status_group,
        max(provider) FILTER (is_last_attempt) AS provider
    FROM trf_payment_receipts
    GROUP BY payment_id
)
SELECT payment_id, user_id, status AS payment_status, amount_usd,
    ifnull(attempts, 0) AS attempts_count, ifnull(paid, 0) AS completed_payouts,
    payout_status_group, provider,
    CASE WHEN paid > 1 THEN 'PAID_TWICE'
        WHEN paid = 1 AND status IS DISTINCT FROM 'SUCCESSFUL' THEN 'PAID_WITHOUT_CHARGE'
        WHEN status = 'SUCCESSFUL' AND completed_payouts = 0 THEN
            CASE WHEN attempts_count = 0 THEN 'NO_PAYOUT'
                WHEN payout_status_group IN ('IN_PROGRESS', 'ON_HOLD') THEN 'IN_FLIGHT'
                WHEN payout_status_group IN ('FAILED', 'CANCELLED') THEN 'UNDELIVERED'
                ELSE 'UNKNOWN' END
    END AS finding
FROM stg_payments LEFT JOIN attempted USING (payment_id)
WHERE finding IS NOT NULL
