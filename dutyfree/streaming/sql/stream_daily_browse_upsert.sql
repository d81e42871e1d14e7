SELECT date_time::DATE AS event_date, type, state, category, count(*) AS visit_count
FROM ${parsed_messages}
WHERE pid IS NULL
GROUP BY ALL
