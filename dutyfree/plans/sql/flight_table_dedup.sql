WITH keyed AS (
    SELECT *, airline_code IS NOT NULL AND flight_num IS NOT NULL AND source_airport IS NOT NULL AS has_key
    FROM ${database_import_job}
)
SELECT * EXCLUDE has_key, count(*) OVER flight AS copies
FROM keyed
WHERE has_key
WINDOW flight AS (PARTITION BY flight_date, airline_code, flight_num, source_airport)
QUALIFY row_number() OVER (
    flight ORDER BY id DESC, destination_airport DESC NULLS LAST, departure_time DESC NULLS LAST,
    departure_delay DESC NULLS LAST, arrival_time DESC NULLS LAST, arrival_delay DESC NULLS LAST,
    airtime DESC NULLS LAST, distance DESC NULLS LAST
) = 1
UNION ALL
SELECT * EXCLUDE has_key, count(*) FROM keyed WHERE NOT has_key GROUP BY ALL
