SELECT * FROM payments UNION ALL SELECT * FROM scan_payments
