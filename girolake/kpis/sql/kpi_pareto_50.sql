WITH ranked AS (
    SELECT user_id, row_number() OVER largest_first AS tpv_rank, lifetime_tpv_usd,
        sum(lifetime_tpv_usd) OVER largest_first AS cumulative_tpv_usd,
        sum(lifetime_tpv_usd) OVER () AS volume, count(*) OVER () AS senders
    FROM dim_user
    WHERE user_id IS NOT NULL AND lifetime_tpv_usd > 0
    WINDOW largest_first AS (ORDER BY lifetime_tpv_usd DESC, user_id)
)
SELECT * EXCLUDE (volume, senders), cumulative_tpv_usd / volume AS cumulative_share,
    tpv_rank / senders AS sender_share
FROM ranked
WHERE tpv_rank <= (SELECT min(tpv_rank) FROM ranked WHERE 2 * cumulative_tpv_usd >= volume)
