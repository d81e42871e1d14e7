SELECT lines.* EXCLUDE (line_id, file_date, is_valid), lines.file_date, reason, field_name, line_text
FROM ${parsed_lines} AS lines
LEFT JOIN (FROM ${flight_line_quarantine} WHERE reason != 'unknown_field') USING (line_id)
