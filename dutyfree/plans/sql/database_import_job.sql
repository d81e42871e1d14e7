SELECT * EXCLUDE id, id FROM flights
