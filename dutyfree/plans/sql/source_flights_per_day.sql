SELECT flight_date, count(*) AS flight_count FROM flights GROUP BY ALL
