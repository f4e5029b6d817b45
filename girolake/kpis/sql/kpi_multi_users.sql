SELECT user_id, count(DISTINCT corridor_key) AS corridors_used,
    count(DISTINCT payment_method_key) AS payment_methods_used,
    max(d.corridors_used) AS max_daily_corridors, max(d.payment_methods_used) AS max_daily_methods,
    max_daily_corridors + max_daily_methods > 2 AS is_same_day_multi
FROM described_transfers
JOIN mart_user_daily d USING (user_id, date_day)
WHERE succeeded
GROUP BY user_id
HAVING count(DISTINCT (corridor_key, payment_method_key)) > 1
