WITH usable AS (
    SELECT * FROM flights
    WHERE airline_code IS NOT NULL AND source_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND arrival_delay IS NOT NULL
),
compared AS (
    SELECT airline_code, arrival_delay - (
        SELECT sum(peer.arrival_delay) / count(*) FROM usable AS peer
        WHERE peer.flight_date = own.flight_date AND peer.source_airport = own.source_airport
          AND peer.destination_airport = own.destination_airport AND peer.airline_code <> own.airline_code
    ) AS excess
    FROM usable AS own
)
SELECT airline_code, count(*) AS flight_count, count(excess) AS compared_count, avg(excess) AS avg_excess_delay,
       count(*) FILTER (excess > 0) AS worse_count
FROM compared
GROUP BY ALL
