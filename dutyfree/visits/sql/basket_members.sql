-- The distinct products of each visitor and clock hour.
SELECT DISTINCT ip_address, date_trunc('hour', date_time) AS basket_hour, pid
FROM ${archived_visits}
WHERE pid IS NOT NULL AND ip_address IS NOT NULL AND date_time IS NOT NULL
