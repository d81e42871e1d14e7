WITH late_days AS (
    SELECT airline_code, flight_num, source_airport, flight_date, max(arrival_delay) AS worst
    FROM flights
    WHERE airline_code IS NOT NULL AND flight_num IS NOT NULL AND source_airport IS NOT NULL
    GROUP BY ALL
    HAVING worst >= 15
),
marked AS (
    SELECT *, flight_date - lag(flight_date) OVER service IS DISTINCT FROM 1 AS begins
    FROM late_days
    WINDOW service AS (PARTITION BY airline_code, flight_num, source_airport ORDER BY flight_date)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER service AS streak
    FROM marked
    WINDOW service AS (PARTITION BY airline_code, flight_num, source_airport ORDER BY flight_date)
)
SELECT airline_code, flight_num, source_airport, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(*) AS streak_days, max(worst) AS max_arrival_delay
FROM numbered
GROUP BY airline_code, flight_num, source_airport, streak
HAVING streak_days >= 3
