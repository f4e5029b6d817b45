SELECT ifnull(period, cohort_month) AS month, transfers_count, active_senders, new_senders,
    repeat_senders, active_senders - new_senders AS returning_senders, repeat_rate,
    transfers_per_sender
FROM (SELECT * FROM transfer_metrics WHERE level = 'month')
FULL JOIN sender_metrics ON period IS NOT DISTINCT FROM cohort_month
