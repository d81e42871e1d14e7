-- Scaling before the division keeps exact halves exact; adding 0 turns -0.0 into 0.0.
SELECT flight_date, airline_code,
       round(100 * sum(arrival_delay) / count(arrival_delay)) / 100 + 0 AS avg_arrival_delay,
       round(100 * sum(departure_delay) / count(departure_delay)) / 100 + 0 AS avg_departure_delay
FROM flights
GROUP BY ALL
