WITH located AS (
    SELECT *,
        regexp_replace(request_state_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS given
    FROM described_payments
    WHERE reports_request_state
)
SELECT coalesce(code, if(ifnull(given, '') = '', 'UNKNOWN', 'NOT_A_STATE')) AS request_state,
    payment_method, count(*) AS payments_count,
    count(*) FILTER (status = 'SUCCESSFUL') AS successful_count,
    count(status) FILTER (failure_category = 'FRAUD_RISK') AS fraud_failed_count,
    successful_count / payments_count AS success_rate,
    fraud_failed_count / payments_count AS fraud_failure_rate
FROM located LEFT JOIN us_states ON given IN (code, 'US-' || code, upper(state_name))
GROUP BY request_state, payment_method
