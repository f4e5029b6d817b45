SELECT table_name, list_max(times) AS latest_created_at,
    DATE '2026-09-23' - list_max(times)::DATE AS age_days,
    (SELECT count(*) FROM unnest(times) u(t) WHERE t::DATE = last_day) AS records_on_latest_day,
    ifnull(len(times) - list_count(times), 0) AS undated_records
FROM (
    SELECT 'payments', list(created_at), max(created_at)::DATE FROM stg_payments
    UNION ALL SELECT 'receipts', list(created_at), max(created_at)::DATE FROM stg_receipts
    UNION ALL SELECT 'disbursements', list(created_at), max(created_at)::DATE FROM stg_disbursements
) sources(table_name, times, last_day)
