WITH windows AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, date_time) AS window_start_time, type, count(*) AS event_count
    FROM ${parsed_messages}
    WHERE type IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(event_count) OVER (PARTITION BY window_start_time) AS window_total,
           (SELECT count(*) FROM visit_archive WHERE visit_archive.type = windows.type) AS usual,
           (SELECT greatest(count(type), 1) FROM visit_archive) AS archived
    FROM windows
)
SELECT window_start_time, type, event_count, window_total * usual / archived AS expected_count
FROM compared
WHERE event_count >= 5 AND event_count * archived >= 3 * window_total * usual
