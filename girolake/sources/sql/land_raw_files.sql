SELECT file_name, source_table, count(*) AS total_lines,
    count(*) FILTER (line_no = 1 OR ifnull(line_text, '') = '') AS skipped_lines,
    count(id) AS loaded_rows, total_lines - skipped_lines - loaded_rows AS rejected_lines
FROM landing_lines
LEFT JOIN (
    SELECT file_name, line_no, id FROM loaded_payment_lines
    UNION ALL SELECT file_name, line_no, id FROM loaded_receipt_lines
    UNION ALL SELECT file_name, line_no, id FROM loaded_disbursement_lines
) USING (file_name, line_no)
GROUP BY file_name, source_table
