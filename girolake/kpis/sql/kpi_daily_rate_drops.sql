WITH days(subject_type, subject, date_day, trials, successes) AS (
    SELECT 'method', payment_method, date_day, payments_count, successful_count
    FROM mart_payment_conversion
    UNION ALL
    SELECT 'provider', provider, date_day, sum(attempts_count)::BIGINT, sum(completed_count)::BIGINT
    FROM mart_payout_performance GROUP BY ALL
), rated AS (
    SELECT *, successes / trials AS rate, (
        SELECT (sum(past.successes) + 1) / (sum(past.trials) + 2) FROM days past
        WHERE past.subject_type = now.subject_type AND past.subject = now.subject
            AND now.date_day - past.date_day BETWEEN 1 AND 28
    ) AS baseline_rate
    FROM days now
)
SELECT *, (rate - baseline_rate) / sqrt(baseline_rate * (1 - baseline_rate) / trials) AS z_score,
    ifnull(round(z_score, 6) < -3, false) AS is_drop
FROM rated
