WITH events AS ${timely_events}
SELECT browse.message_id, browse.ip_address, browse.type, browse.date_time AS browse_time,
       cart.date_time AS cart_time, cart.pid
FROM (FROM events WHERE pid IS NULL) AS browse
LEFT JOIN (FROM events WHERE pid IS NOT NULL) AS cart
  ON cart.ip_address = browse.ip_address AND cart.type = browse.type
 AND cart.date_time BETWEEN browse.date_time AND browse.date_time + INTERVAL 600 SECONDS
QUALIFY row_number() OVER (PARTITION BY browse.message_id ORDER BY cart.date_time, cart.pid) = 1
