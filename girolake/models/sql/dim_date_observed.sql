WITH created AS (
    SELECT created_at FROM payments
    UNION ALL SELECT created_at FROM receipts
    UNION ALL SELECT created_at FROM disbursements
), days AS (
    SELECT unnest(range(make_date(year(min(created_at)), 1, 1),
                        make_date(year(max(created_at)) + 1, 1, 1), INTERVAL 1 DAY))::DATE AS d
    FROM created
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS date_day, year(d) AS year,
    quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
    make_date(year(d), month(d), 1) AS month_start_date, left(d::VARCHAR, 7) AS year_month,
    week(d) AS week_of_year, d - (isodow(d) - 1)::INT AS week_start_date, day(d) AS day_of_month,
    isodow(d) AS day_of_week, dayname(d) AS day_name,
    dayname(d) IN ('Saturday', 'Sunday') AS is_weekend, day(d + 1) = 1 AS is_month_end
FROM days
