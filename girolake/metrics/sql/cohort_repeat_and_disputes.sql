WITH paid AS (
    SELECT cohort_month AS cohort, count(*) FILTER (status = 'SUCCESSFUL') AS successful_payments,
        count(*) FILTER (has_dispute_chargeback) AS disputed_payments
    FROM stg_payments LEFT JOIN dim_user USING (user_id)
    GROUP BY ALL
)
SELECT ifnull(cohort_month, cohort) AS cohort_month, ifnull(new_senders, 0) AS new_senders,
    ifnull(repeat_senders, 0) AS repeat_senders, repeat_rate,
    ifnull(successful_payments, 0) AS successful_payments,
    ifnull(disputed_payments, 0) AS disputed_payments,
    disputed_payments / nullif(successful_payments, 0) AS dispute_rate
FROM sender_metrics
FULL JOIN paid ON cohort IS NOT DISTINCT FROM cohort_month
