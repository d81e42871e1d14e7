WITH objects AS (
    SELECT file_date, object, count(*) OVER (PARTITION BY file_date) AS file_lines
    FROM ${line_objects}
    WHERE object IS NOT NULL
),
entries AS (
    SELECT file_date, file_lines, entry.key AS field_name, entry.value ->> '$' AS text,
           nullif(entry.type, 'NULL') AS kind
    FROM objects, json_each(object) AS entry
)
SELECT file_date, field_name,
       CASE count(kind)
           WHEN 0 THEN 'string'
           WHEN count(*) FILTER (kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
           WHEN count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
           WHEN count(*) FILTER (kind = 'BOOLEAN') THEN 'boolean'
           WHEN count(try_cast(text AS DATE)) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d')) THEN 'date'
           WHEN count(*) FILTER (kind = 'OBJECT') THEN 'struct'
           WHEN count(*) FILTER (kind = 'ARRAY') THEN 'array'
           ELSE 'string'
       END AS detected_type,
       count(kind) AS value_count, max(file_lines) - count(kind) AS null_count
FROM entries
GROUP BY file_date, field_name
