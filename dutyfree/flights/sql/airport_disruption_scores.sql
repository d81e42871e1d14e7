WITH days AS (
    SELECT source_airport, flight_date, avg(departure_delay) AS day_delay
    FROM flights
    WHERE source_airport IS NOT NULL AND departure_delay IS NOT NULL
    GROUP BY ALL
)
SELECT day.source_airport, day.flight_date, day.day_delay, count(past.day_delay) AS baseline_days,
       avg(past.day_delay) AS baseline_delay,
       CASE WHEN baseline_days >= 2
            THEN (day.day_delay - baseline_delay) / greatest(stddev_samp(past.day_delay), 1) END AS z_score
FROM days AS day
LEFT JOIN days AS past
  ON past.source_airport = day.source_airport AND day.flight_date - past.flight_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3
