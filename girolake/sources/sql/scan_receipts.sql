SELECT * EXCLUDE (file_name, line_no) FROM loaded_receipt_lines
