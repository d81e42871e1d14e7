WITH events AS (
    SELECT *, row_number() OVER () AS event
    FROM ${archived_visits}
    WHERE ip_address IS NOT NULL AND date_time IS NOT NULL
)
SELECT cart.ip_address, cart.date_time AS cart_time, cart.pid, browse.date_time AS browse_time,
       browse.category AS browse_category, browse.type AS browse_type
FROM (FROM events WHERE pid IS NOT NULL) AS cart
LEFT JOIN (FROM events WHERE pid IS NULL) AS browse
  ON browse.ip_address = cart.ip_address
 AND browse.date_time BETWEEN cart.date_time - INTERVAL 1800 SECONDS AND cart.date_time
QUALIFY row_number() OVER (
    PARTITION BY cart.event ORDER BY browse.date_time DESC, browse.category NULLS LAST, browse.type NULLS LAST
) = 1
