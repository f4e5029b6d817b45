WITH sums AS (
    SELECT scope, provider,
        sum(COLUMNS('^(attempts|completed|failed|retry_attempts)_count$'))::BIGINT
    FROM (SELECT *, unnest(['ALL', corridor_name]) AS scope FROM mart_payout_performance)
    WHERE scope IS NOT NULL
    GROUP BY scope, provider
)
SELECT scope, provider,
    row_number() OVER (PARTITION BY scope ORDER BY -failed_count, attempts_count, provider)
        AS failed_rank,
    attempts_count, completed_count, failed_count, retry_attempts_count,
    completed_count / attempts_count AS completion_rate,
    failed_count / attempts_count AS failure_rate,
    retry_attempts_count / attempts_count AS retry_rate,
    attempts_count / sum(attempts_count) OVER (PARTITION BY scope) AS attempts_share
FROM sums
