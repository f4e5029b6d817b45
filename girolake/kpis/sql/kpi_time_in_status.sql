WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY valid_from)
        - row_number() OVER (PARTITION BY disbursement_id, status_group ORDER BY valid_from) AS run
    FROM snapshot_disbursement_status
), spells AS (
    SELECT disbursement_id, status_group, run,
        first(ifnull(provider, 'UNKNOWN') ORDER BY valid_from) AS provider,
        date_sub('minute', min(valid_from), last(valid_to ORDER BY valid_from)) AS minutes
    FROM runs GROUP BY ALL
)
SELECT provider, status_group, count(DISTINCT disbursement_id) AS disbursements_count,
    count(minutes) AS closed_spells, count(*) - count(minutes) AS open_spells,
    avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM spells
WHERE status_group IN ('IN_PROGRESS', 'ON_HOLD')
GROUP BY ALL
