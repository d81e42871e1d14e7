SELECT flight_date, distance_category,
       round(100 * sum(arrival_delay) / count(arrival_delay)) / 100 + 0 AS avg_arrival_delay,
       round(100 * sum(departure_delay) / count(departure_delay)) / 100 + 0 AS avg_departure_delay
FROM ${distance_category}
GROUP BY ALL
ORDER BY distance_category NULLS FIRST
