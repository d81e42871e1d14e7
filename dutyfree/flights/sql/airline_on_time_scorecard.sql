WITH months AS (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, airline_code, count(*) AS flight_count,
           count(arrival_delay) AS arrived_count, count(*) FILTER (arrival_delay < 15) AS on_time_count,
           on_time_count / nullif(arrived_count, 0) AS on_time_share
    FROM flights
    WHERE airline_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CASE WHEN on_time_share IS NOT NULL THEN (
           SELECT 1 + count(*) FROM months AS other
           WHERE other.month_start = months.month_start AND other.on_time_share > months.on_time_share
       )::INT END AS on_time_rank
FROM months
