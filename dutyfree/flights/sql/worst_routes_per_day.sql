SELECT flight_date,
       row_number() OVER (
           PARTITION BY flight_date ORDER BY avg_arrival_delay DESC, source_airport, destination_airport
       )::INT AS route_rank,
       source_airport, destination_airport, flight_count, avg_arrival_delay
FROM (
    SELECT flight_date, source_airport, destination_airport, count(*) AS flight_count,
           round(100 * sum(arrival_delay) / count(*)) / 100 + 0 AS avg_arrival_delay
    FROM flights
    WHERE source_airport IS NOT NULL AND destination_airport IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY ALL
)
QUALIFY route_rank <= 10
