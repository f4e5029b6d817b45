-- All metrics of payments, by method and by month.
SELECT payment_method, month, count(*) AS payments_count,
    count(*) FILTER (status = 'SUCCESSFUL') AS successful_payments,
    count(*) FILTER (status = 'FAILED') AS failed_payments,
    count(*) FILTER (status = 'REFUNDED') AS refunded_payments,
    count(*) FILTER (status IN ('SUCCESSFUL', 'REFUNDED')) AS refunded_or_successful_payments,
    count(*) FILTER (has_dispute_chargeback) AS disputed_payments,
    count(status) FILTER (
        failure_category IN ('INSUFFICIENT_FUNDS', 'AUTHENTICATION', 'PROVIDER_OR_BANK')
    ) AS recoverable_failed_payments,
    count(status) FILTER (failure_category = 'FRAUD_RISK') AS fraud_failed_payments,
    sum(amount_usd) AS attempted_amount_usd,
    sum(CASE status WHEN 'SUCCESSFUL' THEN amount_usd ELSE 0 END) AS successful_amount_usd,
    sum(CASE WHEN has_dispute_chargeback THEN amount_usd ELSE 0 END) AS disputed_amount_usd,
    attempted_amount_usd - successful_amount_usd AS failed_amount_usd,
    successful_payments / payments_count AS success_rate,
    refunded_payments / nullif(refunded_or_successful_payments, 0) AS refund_rate,
    recoverable_failed_payments / nullif(failed_payments, 0) AS recoverable_failure_share,
    disputed_payments / nullif(successful_payments, 0) AS dispute_rate,
    disputed_amount_usd / nullif(successful_amount_usd, 0) AS disputed_share_of_tpv,
    fraud_failed_payments / payments_count AS fraud_failure_rate
FROM described_payments
GROUP BY GROUPING SETS (payment_method, month)
