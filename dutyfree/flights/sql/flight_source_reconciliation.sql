WITH records AS (
    SELECT 'database' AS side, * FROM flights
    UNION BY NAME
    SELECT 'files' AS side, * EXCLUDE (line_id, file_date, is_valid) FROM ${parsed_lines} WHERE is_valid
),
sets AS (
    SELECT flight_date, id,
           list(record ORDER BY record) FILTER (side = 'database') AS in_database,
           list(record ORDER BY record) FILTER (side = 'files') AS in_files
    FROM (SELECT side, flight_date, id, json_array(*COLUMNS(* EXCLUDE side))::VARCHAR AS record FROM records)
    GROUP BY ALL
)
SELECT flight_date, count(*) FILTER (in_files IS NULL) AS only_database,
       count(*) FILTER (in_database IS NULL) AS only_files,
       count(*) FILTER (in_database = in_files) AS agreeing, count(*) FILTER (in_database <> in_files) AS differing
FROM sets
GROUP BY ALL
