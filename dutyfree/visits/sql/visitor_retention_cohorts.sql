WITH events AS (FROM ${archived_visits} WHERE ip_address IS NOT NULL AND date_time IS NOT NULL),
visitors AS (
    SELECT ip_address, min(event_date) AS cohort_date, count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM events
    GROUP BY ip_address
)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_later, count(DISTINCT ip_address) AS active_visitors,
       cohort_size, active_visitors / cohort_size AS retention
FROM events JOIN visitors USING (ip_address)
GROUP BY cohort_date, days_later, cohort_size
