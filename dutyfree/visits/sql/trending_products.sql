WITH days AS (
    SELECT event_date, pid, count(*) AS cart_count
    FROM ${archived_visits}
    WHERE pid IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT day.*, coalesce(sum(past.cart_count), 0)::BIGINT AS previous_week_count
    FROM days AS day
    LEFT JOIN days AS past ON past.pid = day.pid AND day.event_date - past.event_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date ORDER BY 7 * cart_count - previous_week_count DESC, pid
       )::INT AS trend_rank,
       pid, cart_count, previous_week_count, cart_count - previous_week_count / 7 AS rise
FROM compared
WHERE 7 * cart_count > previous_week_count
QUALIFY trend_rank <= 10
