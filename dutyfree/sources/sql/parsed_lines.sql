-- Every line that is not blank as a flight, with null for missing and ill-typed fields.
SELECT line_id, file_date, count(checked) = 12 AS is_valid,
       max(checked) FILTER (field = 'flight_date')::DATE AS flight_date,
       max(checked) FILTER (field = 'airline_code') AS airline_code,
       max(checked) FILTER (field = 'flight_num')::BIGINT AS flight_num,
       max(checked) FILTER (field = 'source_airport') AS source_airport,
       max(checked) FILTER (field = 'destination_airport') AS destination_airport,
       max(checked) FILTER (field = 'departure_time')::BIGINT AS departure_time,
       max(checked) FILTER (field = 'departure_delay')::BIGINT AS departure_delay,
       max(checked) FILTER (field = 'arrival_time')::BIGINT AS arrival_time,
       max(checked) FILTER (field = 'arrival_delay')::BIGINT AS arrival_delay,
       max(checked) FILTER (field = 'airtime')::BIGINT AS airtime,
       max(checked) FILTER (field = 'distance')::BIGINT AS distance,
       max(checked) FILTER (field = 'id')::BIGINT AS id
FROM ${line_fields}
GROUP BY line_id, file_date
