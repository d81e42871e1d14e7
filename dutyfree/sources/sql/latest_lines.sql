-- Each id's latest valid line.
SELECT * EXCLUDE (line_id, file_date, is_valid)
FROM ${parsed_lines}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, line_id DESC) = 1
