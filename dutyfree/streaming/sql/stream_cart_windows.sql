SELECT time_bucket(INTERVAL 30 SECONDS, date_time) AS window_start_time,
       window_start_time + INTERVAL 30 SECONDS AS window_end_time, category, type, state,
       string_agg(pid, ',' ORDER BY pid) AS pids_incart, count(*) AS product_count
FROM ${parsed_messages}
WHERE pid IS NOT NULL AND date_time IS NOT NULL
GROUP BY ALL
