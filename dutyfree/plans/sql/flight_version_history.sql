WITH records AS (
    SELECT * EXCLUDE (line_id, file_date, is_valid), file_date,
           (flight_date, airline_code, flight_num, source_airport, destination_airport, departure_time,
            departure_delay, arrival_time, arrival_delay, airtime, distance) AS fields
    FROM ${parsed_lines}
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY id, file_date ORDER BY line_id DESC) = 1
),
changes AS (FROM records QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY file_date))
SELECT * EXCLUDE (file_date, fields), row_number() OVER life AS version_no, file_date AS valid_from,
       lead(file_date) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY id ORDER BY file_date)
