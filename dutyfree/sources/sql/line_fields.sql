-- One row per line and declared field, with the field's text if it has the right type.
WITH fields AS (
    SELECT *, unnest(['flight_date', 'airline_code', 'flight_num', 'source_airport', 'destination_airport',
                      'departure_time', 'departure_delay', 'arrival_time', 'arrival_delay', 'airtime',
                      'distance', 'id']) AS field
    FROM ${line_objects}
),
written AS (SELECT *, json_type(object, field) AS kind, object ->> field AS text FROM fields)
SELECT line_id, file_date, field, text IS NULL AS is_missing,
       CASE WHEN field = 'flight_date'
            THEN if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL, text, NULL)
            WHEN field IN ('airline_code', 'source_airport', 'destination_airport')
            THEN if(kind = 'VARCHAR', text, NULL)
            ELSE if(kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL, text, NULL)
       END AS checked
FROM written
