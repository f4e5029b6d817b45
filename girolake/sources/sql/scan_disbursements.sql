SELECT * EXCLUDE (file_name, line_no) FROM loaded_disbursement_lines
