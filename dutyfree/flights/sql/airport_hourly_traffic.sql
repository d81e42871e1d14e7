WITH timed AS ${timed_flights},
movements AS (
    SELECT source_airport AS airport, flight_date + to_minutes(departs) AS moment, true AS leaves, departure_delay
    FROM timed
    UNION ALL BY NAME
    SELECT destination_airport AS airport, flight_date + to_minutes(arrives) AS moment, false AS leaves, arrival_delay
    FROM timed
)
SELECT airport, moment::DATE AS traffic_date, hour(moment)::INT AS traffic_hour,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
       round(100 * sum(departure_delay) / count(departure_delay)) / 100 + 0 AS avg_departure_delay,
       round(100 * sum(arrival_delay) / count(arrival_delay)) / 100 + 0 AS avg_arrival_delay
FROM movements
WHERE airport IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
