SELECT * FROM ${archived_visits}
