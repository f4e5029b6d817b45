SELECT user_id, date_day AS last_active_day, lead(date_day) OVER own_days AS returned_day,
    ifnull(returned_day, max(date_day) OVER ()) - date_day AS gap_days,
    returned_day IS NOT NULL AS is_reactivated,
    sum(ifnull(tpv_usd, 0)) OVER own_days AS tpv_before_usd
FROM mart_user_daily
WINDOW own_days AS (PARTITION BY user_id ORDER BY date_day)
QUALIFY gap_days > 60
