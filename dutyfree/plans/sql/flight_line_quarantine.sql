WITH lines AS ${line_objects},
fields AS ${line_fields},
faults AS (
    SELECT line_id, 1 AS priority, 'malformed' AS reason, NULL AS field_name FROM lines WHERE object IS NULL
    UNION ALL
    SELECT line_id, 2, 'missing_field', field FROM fields WHERE is_missing
    UNION ALL
    SELECT line_id, 3, 'wrong_type', field FROM fields WHERE checked IS NULL
    UNION ALL
    SELECT line_id, 4, 'unknown_field', field
    FROM (SELECT line_id, unnest(json_keys(object)) AS field FROM lines) ANTI JOIN fields USING (line_id, field)
)
SELECT line_id, file_date, reason, field_name, line_text
FROM lines JOIN faults USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY priority, field_name) = 1
