WITH wide AS (
    SELECT month, COLUMNS(* EXCLUDE (month))::DOUBLE
    FROM (SELECT period AS month, * EXCLUDE (level, period, place)
          FROM transfer_metrics WHERE level = 'month')
    FULL JOIN (SELECT * EXCLUDE (payment_method) FROM payment_metrics) USING (month)
    FULL JOIN (SELECT * EXCLUDE (provider, payer_name) FROM payout_metrics) USING (month)
    FULL JOIN (SELECT month, new_senders, repeat_senders, returning_senders, repeat_rate
               FROM senders_monthly) USING (month)
    WHERE month IS NOT NULL
)
SELECT month, metric_name, if(metric_name LIKE 'median%', NULL, value) AS exact_value,
    if(metric_name LIKE 'median%', value, NULL) AS approximate_value
FROM wide UNPIVOT INCLUDE NULLS (value FOR metric_name IN (COLUMNS(* EXCLUDE (month))))
