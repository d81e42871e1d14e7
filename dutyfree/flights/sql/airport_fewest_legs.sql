WITH RECURSIVE direct AS (
    SELECT airline_code, source_airport, destination_airport, min(distance) AS distance
    FROM flights
    WHERE airline_code IS NOT NULL AND source_airport <> destination_airport AND distance >= 0
    GROUP BY ALL
),
reached (airline_code, origin, destination, legs, distance) USING KEY (airline_code, origin, destination) AS (
    SELECT airline_code, source_airport, destination_airport, 1, distance FROM direct
    UNION ALL
    SELECT trip.airline_code, trip.origin, leg.destination_airport, trip.legs + 1, min(trip.distance + leg.distance)
    FROM reached AS trip
    JOIN direct AS leg ON leg.airline_code = trip.airline_code AND leg.source_airport = trip.destination
    ANTI JOIN recurring.reached AS known
      ON known.airline_code = trip.airline_code AND known.origin = trip.origin
     AND known.destination = leg.destination_airport
    WHERE leg.destination_airport <> trip.origin
    GROUP BY ALL
)
SELECT * FROM reached
