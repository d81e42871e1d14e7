SELECT * EXCLUDE event_date FROM ${archived_visits} WHERE pid IS NULL
