WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY ip_address ORDER BY epoch_us(date_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS events
    FROM ${archived_visits}
    WHERE ip_address IS NOT NULL AND date_time IS NOT NULL
)
SELECT ip_address, max(events) AS peak_events, first(date_time ORDER BY events DESC, date_time) AS peak_time,
       count(*) AS event_count, count(pid) AS cart_count
FROM loads
GROUP BY ip_address
HAVING peak_events >= 20
