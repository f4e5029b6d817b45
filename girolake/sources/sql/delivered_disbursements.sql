SELECT * FROM disbursements
UNION ALL
SELECT * EXCLUDE (extract_date) FROM disbursement_changes
