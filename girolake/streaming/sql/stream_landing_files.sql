SELECT source_table, created_at::DATE AS created_day, count(*) AS loaded_rows,
    sum(amount) AS amount_total, max(created_at) AS latest_created_at
FROM (
    SELECT 'payments' AS source_table, amount, created_at FROM scan_payments
    UNION ALL SELECT 'receipts', amount_charged, created_at FROM scan_receipts
    UNION ALL SELECT 'disbursements', amount, created_at FROM scan_disbursements
)
GROUP BY ALL
