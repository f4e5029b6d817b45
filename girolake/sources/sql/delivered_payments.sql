SELECT * FROM payments
UNION ALL
SELECT * EXCLUDE (extract_date) FROM payment_changes
