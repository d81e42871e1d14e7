SELECT event_date, state,
       row_number() OVER (PARTITION BY event_date, state ORDER BY count(*) DESC, pid)::INT AS product_rank,
       pid, count(*) AS cart_count, count(DISTINCT ip_address) AS visitor_count
FROM ${archived_visits}
WHERE pid IS NOT NULL AND date_time IS NOT NULL
GROUP BY event_date, state, pid
QUALIFY product_rank <= 10
