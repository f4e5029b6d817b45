WITH RECURSIVE paid AS (
    SELECT DISTINCT user_id, beneficiary_id FROM stg_receipts
    WHERE user_id IS NOT NULL AND beneficiary_id IS NOT NULL
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM paid
    UNION
    SELECT next.user_id, r.other
    FROM reached r JOIN paid own USING (user_id) JOIN paid next USING (beneficiary_id)
    WHERE r.other < next.user_id
), labelled AS (
    SELECT *, count(*) OVER (PARTITION BY beneficiary_id) AS payers,
        count(DISTINCT user_id) OVER (PARTITION BY cluster_id) AS cluster_senders,
        count(DISTINCT beneficiary_id) OVER (PARTITION BY cluster_id) AS cluster_beneficiaries
    FROM paid
    JOIN (SELECT user_id, min(other) AS cluster_id FROM reached GROUP BY ALL) USING (user_id)
)
SELECT user_id, cluster_id, cluster_senders, cluster_beneficiaries, count(*) AS own_beneficiaries,
    count(*) FILTER (payers > 1) AS shared_beneficiaries
FROM labelled
GROUP BY ALL
