SELECT * EXCLUDE id, id, flight_date <= DATE '2019-05-13' AS missed_by_date_mark, max(id) OVER () AS new_mark
FROM flights
WHERE id >= (SELECT min(id) FROM flights WHERE flight_date > DATE '2019-05-13')
