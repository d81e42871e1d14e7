SELECT ['date+airline+distance', 'date+airline', 'date+distance', 'date', 'airline+distance', 'airline', 'distance',
        'all'][grouping(flight_date, airline_code, distance_category) + 1] AS grouped_by,
       flight_date, airline_code, distance_category, count(*) AS flight_count,
       round(100 * sum(arrival_delay) / count(arrival_delay)) / 100 + 0 AS avg_arrival_delay,
       round(100 * sum(departure_delay) / count(departure_delay)) / 100 + 0 AS avg_departure_delay
FROM ${distance_category}
GROUP BY CUBE (flight_date, airline_code, distance_category)
HAVING count(*) > 0
