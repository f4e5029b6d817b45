-- All metrics of senders, by cohort.
SELECT cohort_month, count(user_id) FILTER (has_successful_payment) AS new_senders,
    count(user_id) FILTER (is_repeat_user) AS repeat_senders,
    repeat_senders / nullif(new_senders, 0) AS repeat_rate
FROM dim_user
GROUP BY cohort_month
