SELECT *
FROM ${stream_cart_windows}
WHERE window_end_time <= (SELECT max(date_time) - INTERVAL 2 MINUTES FROM ${parsed_messages} WHERE pid IS NOT NULL)
