WITH lines AS (
    SELECT *, if(distance BETWEEN 0 AND 5000, greatest((distance + 499) // 500, 1)::INT, NULL) AS distance_category
    FROM ${parsed_lines}
),
keyed AS (
    SELECT 'airline' AS report, file_date, flight_date, arrival_delay, departure_delay, airline_code FROM lines
    UNION ALL BY NAME
    SELECT 'route' AS report, file_date, flight_date, arrival_delay, departure_delay,
           source_airport, destination_airport
    FROM lines
    UNION ALL BY NAME
    SELECT 'dist_cat' AS report, file_date, flight_date, arrival_delay, departure_delay, distance_category FROM lines
)
SELECT report, file_date AS run_date, flight_date, airline_code, source_airport, destination_airport, distance_category,
       round(100 * sum(arrival_delay) / count(arrival_delay)) / 100 + 0 AS avg_arrival_delay,
       round(100 * sum(departure_delay) / count(departure_delay)) / 100 + 0 AS avg_departure_delay
FROM keyed
GROUP BY ALL
