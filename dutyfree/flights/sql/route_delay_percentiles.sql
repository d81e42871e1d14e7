SELECT source_airport, destination_airport, len(delays) AS flight_count,
       delays[(50 * len(delays) + 99) // 100] AS p50_delay,
       delays[(90 * len(delays) + 99) // 100] AS p90_delay,
       delays[(99 * len(delays) + 99) // 100] AS p99_delay,
       delays[-1] AS max_delay
FROM (
    SELECT source_airport, destination_airport, list(arrival_delay ORDER BY arrival_delay) AS delays
    FROM flights
    WHERE arrival_delay IS NOT NULL
    GROUP BY ALL
)
