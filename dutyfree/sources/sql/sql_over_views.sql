SELECT *, notable / records AS notable_share
FROM (
    SELECT 'flights' AS domain, flight_date AS day, count(*) AS records,
           count(*) FILTER (arrival_delay >= 15) AS notable
    FROM flights GROUP BY ALL
    UNION ALL
    SELECT 'visits', event_date, count(*), count(pid) FROM ${archived_visits} GROUP BY ALL
)
