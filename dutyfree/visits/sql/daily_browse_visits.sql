SELECT event_date, type, state, category, count(*) AS visit_count
FROM ${archived_visits}
WHERE pid IS NULL
GROUP BY ALL
