SELECT flight_date, airline_code, flight_num, source_airport, destination_airport, departure_time, departure_delay,
       arrival_time, arrival_delay, airtime, distance, id, band::INT AS distance_category
FROM flights
LEFT JOIN range(1, 11) AS bands (band) ON distance BETWEEN if(band = 1, 0, 500 * band - 499) AND 500 * band
