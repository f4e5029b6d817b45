WITH weighed AS (
    SELECT *, amount_charged_usd::DECIMAL(38, 2) + promotion_amount_usd AS weight,
        weight > 0 AND exchange_rate > 0 AS rated
    FROM trf_transfers
    WHERE payment_status = 'SUCCESSFUL' AND receipt_created_at IS NOT NULL
), daily AS (
    SELECT receipt_created_at::DATE AS date_day, destination_country_code AS country_code,
        destination_currency AS currency_code, count(*) AS transfers_count,
        sum(destination_amount_local) AS destination_amount_local,
        count(*) FILTER (rated) AS rated_count,
        ifnull(sum(weight) FILTER (rated), 0) AS converted_usd,
        sum(weight::DOUBLE * exchange_rate) FILTER (rated) / sum(weight) FILTER (rated) AS avg_rate,
        min(exchange_rate) FILTER (rated) AS min_rate, max(exchange_rate) FILTER (rated) AS max_rate
    FROM weighed
    GROUP BY 1, 2, 3
)
SELECT *,
    lag(avg_rate IGNORE NULLS) OVER (PARTITION BY country_code, currency_code ORDER BY date_day)
        AS previous_rate,
    avg_rate / previous_rate AS rate_ratio
FROM daily
