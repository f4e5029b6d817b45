SELECT *, fee_revenue_usd - promotion_cost_usd AS net_revenue_usd,
    fee_revenue_usd / nullif(tpv_usd, 0) AS take_rate, tpv_usd / transfers_count AS avg_ticket_usd
FROM (
    SELECT date_day, corridor_name, country_code, country_name, currency_code, payment_method,
        payment_method_category, count(*) AS transfers_count,
        count(DISTINCT user_id) AS active_senders, sum(payment_amount_usd) AS tpv_usd,
        sum(amount_charged_usd) AS principal_usd, sum(fee_usd) AS fee_revenue_usd,
        sum(promotion_amount_usd) AS promotion_cost_usd
    FROM described_transfers
    WHERE succeeded AND year(date_day) = 2026
    GROUP BY ALL
)
