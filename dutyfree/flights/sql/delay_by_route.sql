SELECT flight_date, source_airport, destination_airport,
       round(100 * sum(arrival_delay) / count(arrival_delay)) / 100 + 0 AS avg_arrival_delay,
       round(100 * sum(departure_delay) / count(departure_delay)) / 100 + 0 AS avg_departure_delay
FROM flights
GROUP BY ALL
