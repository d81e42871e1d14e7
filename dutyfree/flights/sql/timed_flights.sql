-- The flights with the minutes from the start of their date to departure and arrival.
WITH clocks AS (
    SELECT 100 * (minute // 60) + minute % 60 AS hhmm, minute % 1440 AS minute FROM range(0, 1441) AS day (minute)
)
SELECT flights.*, leaves.minute AS departs,
       CASE WHEN lands.minute < leaves.minute THEN lands.minute + 1440
            WHEN lands.minute >= leaves.minute THEN lands.minute END AS arrives
FROM flights
LEFT JOIN clocks AS leaves ON leaves.hhmm = departure_time
LEFT JOIN clocks AS lands ON lands.hhmm = arrival_time
