SELECT level AS geo_level, place AS member,
    row_number() OVER (PARTITION BY level ORDER BY tpv_usd DESC, place) AS tpv_rank,
    tpv_usd, fee_revenue_usd, promotion_cost_usd, net_revenue_usd, take_rate, net_take_rate,
    promotion_intensity
FROM transfer_metrics
WHERE level IN ('subregion', 'country', 'corridor')
