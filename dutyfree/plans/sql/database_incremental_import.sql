SELECT * EXCLUDE id, id, max(flight_date) OVER () AS new_mark FROM flights WHERE flight_date > DATE '2019-05-13'
