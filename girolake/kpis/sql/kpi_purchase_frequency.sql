SELECT month, active_days, count(DISTINCT user_id) AS senders,
    senders / sum(senders) OVER (PARTITION BY month) AS sender_share,
    sum(transfers_count)::BIGINT AS transfers_count, sum(ifnull(tpv_usd, 0)) AS tpv_usd
FROM (SELECT *, date_trunc('month', date_day)::DATE AS month,
          count(*) OVER (PARTITION BY user_id, month) AS active_days
      FROM mart_user_daily)
GROUP BY month, active_days
