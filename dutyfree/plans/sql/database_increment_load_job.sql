SELECT * EXCLUDE id, id,
       CASE WHEN flight_date > DATE '2019-05-15' THEN max(flight_date) OVER ()
            WHEN flight_date > DATE '2019-05-13' THEN flight_date END AS extract_mark,
       CASE WHEN flight_date > DATE '2019-05-14' THEN count(*) OVER ()
            WHEN flight_date = DATE '2019-05-14' THEN count(*) FILTER (flight_date <= DATE '2019-05-14') OVER ()
       END AS table_rows
FROM flights
