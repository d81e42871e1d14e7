SELECT category, type, state, count(*) AS "count" FROM ${parsed_messages} WHERE pid IS NOT NULL GROUP BY ALL
