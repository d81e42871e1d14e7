WITH placed AS (
    SELECT pid, time_bucket(INTERVAL 5 MINUTES, date_time) - to_minutes(unnest([0, 5])) AS window_start_time
    FROM ${parsed_messages}
    WHERE pid IS NOT NULL AND date_time IS NOT NULL
)
SELECT window_start_time, window_start_time + INTERVAL 10 MINUTES AS window_end_time,
       row_number() OVER (PARTITION BY window_start_time ORDER BY count(*) DESC, pid)::INT AS product_rank,
       pid, count(*) AS cart_count
FROM placed
GROUP BY window_start_time, pid
QUALIFY product_rank <= 5
