SELECT * FROM receipts UNION ALL SELECT * FROM scan_receipts
