SELECT p.* EXCLUDE (payment_method), m.*, s.payment_status_key, s.failure_category,
    p.created_at::DATE AS date_day, date_trunc('month', p.created_at)::DATE AS month
FROM stg_payments p
JOIN dim_payment_method m ON m.payment_method = ifnull(p.payment_method, 'UNKNOWN')
JOIN dim_payment_status s ON s.payment_status IS NOT DISTINCT FROM p.status
    AND s.payment_status_detail = ifnull(p.status_detail, 'NONE')
