WITH marked AS (
    SELECT *, coalesce(date_time - lag(date_time) OVER visitor > INTERVAL 1800 SECONDS, true) AS begins
    FROM ${timely_events}
    WINDOW visitor AS (PARTITION BY ip_address ORDER BY date_time)
)
SELECT ip_address, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) - count(pid) AS browse_count, count(pid) AS cart_count
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY ip_address ORDER BY date_time) AS session FROM marked)
GROUP BY ip_address, session
