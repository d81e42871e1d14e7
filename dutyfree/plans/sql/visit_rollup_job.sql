SELECT * FROM ${daily_browse_visits}
