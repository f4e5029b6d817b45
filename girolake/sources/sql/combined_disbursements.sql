SELECT * FROM disbursements UNION ALL SELECT * FROM scan_disbursements
