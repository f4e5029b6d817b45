WITH corridors AS (
    SELECT corridor_name, sum(ifnull(tpv_usd, 0)) AS tpv_usd,
        sum(ifnull(fee_revenue_usd, 0) - ifnull(promotion_cost_usd, 0)) AS net_revenue_usd
    FROM mart_finance_daily GROUP BY ALL
), overall AS (
    SELECT nullif(sum(net_revenue_usd), 0) FROM corridors
)
SELECT corridor_name, row_number() OVER best_first AS revenue_rank, tpv_usd, net_revenue_usd,
    net_revenue_usd / (FROM overall) AS revenue_share,
    sum(net_revenue_usd) OVER best_first / (FROM overall) AS cumulative_share
FROM corridors
WHERE corridor_name IS NOT NULL
WINDOW best_first AS (ORDER BY net_revenue_usd DESC, corridor_name)
QUALIFY revenue_rank <= 5
