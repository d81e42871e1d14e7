SELECT file_date, if(bad_lines = 0, 'loaded', 'rejected') AS status, line_count, bad_lines,
       sum(if(bad_lines = 0, line_count, 0)) OVER (ORDER BY file_date)::BIGINT AS table_rows
FROM (
    SELECT file_date, count(is_valid) AS line_count, count(*) FILTER (NOT is_valid) AS bad_lines
    FROM flight_lines LEFT JOIN ${parsed_lines} USING (line_id, file_date)
    GROUP BY ALL
)
