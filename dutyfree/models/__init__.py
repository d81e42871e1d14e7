"""Models for flight and visit data. Each trains on aggregates, so iterations do not rescan the raw rows."""
