"""Data sources: daily files, the operational database, the message topic and the archive."""
