SELECT user_id, first_payment_at::DATE AS first_payment_date,
    first_successful_payment_at::DATE AS first_successful_payment_date,
    date_trunc('month', first_successful_payment_at)::DATE AS cohort_month,
    successful_payments_count >= 1 AS has_successful_payment,
    successful_payments_count >= 2 AS is_repeat_user,
    payments_count, successful_payments_count, lifetime_tpv_usd
FROM trf_user_activity
