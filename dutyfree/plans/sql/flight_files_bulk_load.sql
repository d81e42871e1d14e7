SELECT * EXCLUDE (line_id, file_date, is_valid)
FROM ${parsed_lines}
WHERE file_date < (SELECT coalesce(min(file_date), DATE 'infinity') FROM ${flight_line_quarantine})
