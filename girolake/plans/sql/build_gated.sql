WITH errors AS (
    SELECT model, count(*) FILTER (status = 'ERROR') AS error_tests
    FROM scan_build_staging_layer GROUP BY ALL
), feeds(model, fed) AS (VALUES
    ('stg_payments', 'trf_user_activity|dim_user|dim_payment_method|dim_payment_status'),
    ('stg_receipts', 'dim_corridor|trf_payment_receipts'),
    ('stg_disbursements', 'dim_disbursement_status|dim_payout_provider|trf_payment_receipts')
), gated AS (
    SELECT b.*, (
        SELECT string_agg(f.model, ',' ORDER BY f.model)
        FROM feeds f JOIN errors e ON e.model = f.model AND e.error_tests > 0
        WHERE regexp_full_match(b.model, f.fed || '|trf_transfers|fct_.*|mart_.*')
    ) AS blocked_by
    FROM scan_build_warehouse b
)
SELECT model, if(blocked_by IS NULL, 'BUILT', 'SKIPPED') AS status, blocked_by, error_tests,
    CASE WHEN blocked_by IS NULL THEN row_count END AS row_count
FROM gated
LEFT JOIN errors USING (model)
