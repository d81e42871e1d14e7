SELECT DISTINCT * FROM ${stream_raw_archive} WHERE date_time IS NOT NULL
