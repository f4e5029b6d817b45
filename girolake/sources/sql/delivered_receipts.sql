SELECT * FROM receipts
UNION ALL
SELECT * EXCLUDE (extract_date) FROM receipt_changes
