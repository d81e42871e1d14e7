WITH usable AS (
    SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS midnight
    FROM ${timed_flights}
    WHERE arrives IS NOT NULL AND source_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND arrival_delay IS NOT NULL AND departure_delay IS NOT NULL
),
pairs AS (
    SELECT onward.source_airport AS airport, onward.flight_date,
           onward.midnight + onward.departs - inbound.midnight - inbound.arrives AS actual,
           actual - onward.departure_delay + inbound.arrival_delay AS planned
    FROM usable AS inbound
    JOIN usable AS onward
      ON onward.airline_code = inbound.airline_code AND onward.source_airport = inbound.destination_airport
)
SELECT airport, flight_date, count(*) AS connection_count, count(*) FILTER (actual < 30) AS missed_count
FROM pairs
WHERE planned BETWEEN 45 AND 180
GROUP BY ALL
