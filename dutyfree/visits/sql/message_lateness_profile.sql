WITH hours AS (
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS message_count, count(lag) AS timed_count,
           count(*) FILTER (lag > 120) AS late_count, list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(date_time)) / 1e6 AS lag FROM ${parsed_messages})
    GROUP BY ALL
)
SELECT * EXCLUDE lags, lags[(50 * timed_count + 99) // 100] AS p50_lag,
       lags[(99 * timed_count + 99) // 100] AS p99_lag, lags[-1] AS max_lag
FROM hours
