WITH series AS (
    SELECT date_day, sum(ifnull(tpv_usd, 0)) AS volume
    FROM calendar_days LEFT JOIN mart_finance_daily USING (date_day)
    WHERE date_day >= (SELECT min(date_day) FROM mart_finance_daily)
        AND date_day <= (SELECT max(date_day) FROM mart_finance_daily)
    GROUP BY ALL
)
SELECT cycle_name, cycle_position, count(*) AS days_count, sum(volume) AS tpv_usd,
    avg(volume)::DOUBLE AS avg_daily_tpv_usd,
    avg(volume) / (SELECT nullif(avg(volume), 0) FROM series) AS seasonal_index
FROM (SELECT volume, unnest(['day_of_week', 'day_of_month', 'month']) AS cycle_name,
          unnest([isodow(date_day), day(date_day), month(date_day)]) AS cycle_position
      FROM series)
GROUP BY cycle_name, cycle_position
