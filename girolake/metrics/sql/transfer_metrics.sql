-- All metrics of transfers, for each grouping that a standing request uses.
WITH sums AS (
    SELECT g.level, g.period, g.place, count(*) FILTER (succeeded) AS transfers_count,
        count(DISTINCT user_id) FILTER (succeeded) AS active_senders,
        sum(CASE WHEN succeeded THEN payment_amount_usd ELSE 0 END) AS tpv_usd,
        sum(CASE WHEN succeeded THEN amount_charged_usd ELSE 0 END) AS principal_usd,
        sum(CASE WHEN succeeded THEN fee_usd ELSE 0 END) AS fee_revenue_usd,
        sum(CASE WHEN succeeded THEN promotion_amount_usd ELSE 0 END) AS promotion_cost_usd,
        count(*) FILTER (succeeded AND attempts_count >= 2) AS retried_transfers,
        count(minutes_to_complete) FILTER (succeeded) AS completed_payout_transfers,
        ifnull(sum(minutes_to_complete) FILTER (succeeded), 0)::BIGINT AS minutes_to_complete_sum
    FROM (
        SELECT *, unnest([
            {'level': grain, 'period': date_trunc(grain, date_day)::DATE, 'place': NULL::VARCHAR}
            FOR grain IN ['day', 'week', 'month', 'quarter', 'year']
        ] || [
            {'level': 'month and country', 'period': month, 'place': country_name},
            {'level': 'subregion', 'period': NULL, 'place': subregion},
            {'level': 'country', 'period': NULL, 'place': country_name},
            {'level': 'corridor', 'period': NULL, 'place': corridor_name}
        ]) AS g
        FROM described_transfers
    )
    GROUP BY ALL
)
SELECT *, fee_revenue_usd - promotion_cost_usd AS net_revenue_usd,
    fee_revenue_usd / nullif(tpv_usd, 0) AS take_rate,
    net_revenue_usd / nullif(tpv_usd, 0) AS net_take_rate,
    promotion_cost_usd / nullif(fee_revenue_usd, 0) AS promotion_intensity,
    tpv_usd / nullif(transfers_count, 0) AS avg_ticket_usd,
    net_revenue_usd / nullif(active_senders, 0) AS net_revenue_per_sender_usd,
    transfers_count / nullif(active_senders, 0) AS transfers_per_sender,
    retried_transfers / nullif(transfers_count, 0) AS transfer_retry_rate,
    minutes_to_complete_sum / nullif(completed_payout_transfers, 0) AS avg_minutes_payment_to_payout
FROM sums
