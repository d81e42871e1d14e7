SELECT concat_ws(',', *COLUMNS(*)) AS record_text
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'null') FROM flights)
