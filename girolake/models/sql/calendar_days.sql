SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS date_day
FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) days(day)
