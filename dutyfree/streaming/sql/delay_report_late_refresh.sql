SELECT flight_date, airline_code, count(*) AS flight_count,
       round(100 * sum(arrival_delay) / count(*)) / 100 + 0 AS avg_arrival_delay,
       round(100 * sum(departure_delay) / count(*)) / 100 + 0 AS avg_departure_delay
FROM ${latest_lines}
GROUP BY ALL
