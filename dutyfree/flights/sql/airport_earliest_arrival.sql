WITH RECURSIVE legs AS (
    SELECT * FROM ${timed_flights}
    WHERE source_airport IS NOT NULL AND destination_airport IS NOT NULL AND arrives IS NOT NULL
),
busiest AS (SELECT source_airport AS origin FROM legs GROUP BY ALL ORDER BY count(*) DESC, origin LIMIT 1),
journeys (flight_date, origin, airport, arrives) AS (
    SELECT flight_date, origin, destination_airport, arrives FROM legs JOIN busiest ON source_airport = origin
    UNION
    SELECT legs.flight_date, origin, legs.destination_airport, legs.arrives
    FROM journeys
    JOIN legs ON legs.flight_date = journeys.flight_date AND legs.source_airport = journeys.airport
             AND legs.departs >= journeys.arrives + 45
)
SELECT flight_date, origin, airport, min(arrives)::INT AS arrival_minute
FROM journeys
WHERE airport <> origin
GROUP BY ALL
