SELECT category, type, state, count(*) AS "count" FROM visit_archive WHERE pid IS NOT NULL GROUP BY ALL
