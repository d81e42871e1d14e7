SELECT date_time::DATE AS event_date, type, state, category, count(*) AS visit_count
FROM (SELECT * EXCLUDE event_date FROM ${archived_visits} UNION ALL BY NAME ${stream_raw_archive})
WHERE pid IS NULL
GROUP BY ALL
