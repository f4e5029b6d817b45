SELECT level AS grain, period AS period_start, transfers_count, active_senders, tpv_usd,
    principal_usd, fee_revenue_usd, promotion_cost_usd, net_revenue_usd, take_rate, net_take_rate,
    promotion_intensity, avg_ticket_usd, net_revenue_per_sender_usd
FROM transfer_metrics
WHERE level IN ('day', 'week', 'month', 'quarter', 'year')
