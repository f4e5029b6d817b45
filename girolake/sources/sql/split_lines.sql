-- Each record line as a list f of its fields, and what each field would be in each type.
SELECT file_name, line_no, source_table, [{
    'text': t,
    'money': TRY_CAST(regexp_extract(t, '^[+-]?[0-9.]+$') AS DECIMAL(18, 2)),
    'rate': TRY_CAST(regexp_extract(t, '^[+-]?[0-9.]+$') AS DECIMAL(18, 9)),
    'whole': TRY_CAST(regexp_extract(t, '^[+-]?[0-9]+$') AS BIGINT),
    'flag': CASE lower(t) WHEN 'true' THEN true WHEN 'false' THEN false END,
    'instant': TRY_CAST(regexp_extract(t, '^[0-9-]{10} [0-9:.]{8,}[+-][0-9:]+$') AS TIMESTAMPTZ)
} FOR t IN [
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]] AS f
FROM landing_lines
WHERE line_no != 1 AND line_text != ''
