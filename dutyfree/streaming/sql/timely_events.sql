-- The visits with an address that reached the topic within two minutes.
SELECT * FROM ${parsed_messages} WHERE ip_address IS NOT NULL AND received_at <= date_time + INTERVAL 2 MINUTES
