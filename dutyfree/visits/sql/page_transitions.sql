WITH moves AS (
    SELECT page AS from_page,
           CASE WHEN lead(date_time) OVER visitor <= date_time + INTERVAL 1800 SECONDS
                THEN lead(page) OVER visitor ELSE 'exit' END AS to_page
    FROM (SELECT *, if(pid IS NULL, 'browse:', 'cart:') || type AS page FROM ${archived_visits})
    WHERE ip_address IS NOT NULL AND date_time IS NOT NULL AND type IS NOT NULL
    WINDOW visitor AS (PARTITION BY ip_address ORDER BY date_time, page)
)
SELECT from_page, to_page, count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share
FROM moves
GROUP BY from_page, to_page
