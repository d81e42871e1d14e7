SELECT event_date, type,
       count(DISTINCT ip_address) FILTER (pid IS NULL) AS browsers,
       count(DISTINCT ip_address) FILTER (pid IS NOT NULL) AS carters,
       count(DISTINCT ip_address) FILTER (pid IS NOT NULL AND date_time >= first_browse) AS converted,
       converted / nullif(browsers, 0) AS conversion_rate
FROM (
    SELECT *, min(date_time) FILTER (pid IS NULL) OVER (PARTITION BY event_date, type, ip_address) AS first_browse
    FROM ${archived_visits}
    WHERE ip_address IS NOT NULL AND date_time IS NOT NULL AND type IS NOT NULL
)
GROUP BY event_date, type
