SELECT day.flight_date, day.airline_code,
       count(arrival_delay) FILTER (day.flight_date - past.flight_date <= 6) AS arrivals_7d,
       avg(arrival_delay) FILTER (day.flight_date - past.flight_date <= 6) AS avg_delay_7d,
       avg_delay_7d - avg(arrival_delay) FILTER (day.flight_date - past.flight_date > 6) AS week_change
FROM (SELECT DISTINCT flight_date, airline_code FROM flights) AS day
JOIN flights AS past ON past.airline_code = day.airline_code AND day.flight_date - past.flight_date BETWEEN 0 AND 13
GROUP BY 1, 2
