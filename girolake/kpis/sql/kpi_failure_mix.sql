SELECT month, failure_category, count(*) AS failed_payments,
    sum(ifnull(amount_usd, 0)) AS amount_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS failure_share,
    failure_category IN ('INSUFFICIENT_FUNDS', 'AUTHENTICATION', 'PROVIDER_OR_BANK')
        AS is_recoverable
FROM described_payments
WHERE status = 'FAILED'
GROUP BY month, failure_category
