SELECT user_id, cohort_month, min(date_day) AS first_active_day,
    list(date_day ORDER BY date_day)[2] AS second_active_day,
    second_active_day - first_active_day AS days_to_second
FROM mart_user_daily
GROUP BY user_id, cohort_month
