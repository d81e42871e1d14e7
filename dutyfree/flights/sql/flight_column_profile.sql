WITH numbers AS (
    FROM (SELECT * EXCLUDE (airline_code, source_airport, destination_airport) FROM flights)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE flight_date)))
),
texts AS (
    FROM (SELECT flight_date, airline_code, source_airport, destination_airport FROM flights)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE flight_date)))
)
SELECT flight_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value
FROM numbers GROUP BY ALL
UNION ALL
SELECT flight_date, column_name, count(*), count(*) - count(value), count(DISTINCT value), min(value), max(value)
FROM texts GROUP BY ALL
