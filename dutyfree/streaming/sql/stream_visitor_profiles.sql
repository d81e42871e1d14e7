SELECT ip_address, min(date_time) AS first_seen, max(date_time) AS last_seen,
       count(*) - count(pid) AS browse_count, count(pid) AS cart_count,
       first(pid ORDER BY date_time DESC, pid DESC) FILTER (pid IS NOT NULL) AS last_pid
FROM (${archived_visits} UNION ALL BY NAME ${stream_raw_archive})
WHERE ip_address IS NOT NULL AND date_time IS NOT NULL
GROUP BY ip_address
