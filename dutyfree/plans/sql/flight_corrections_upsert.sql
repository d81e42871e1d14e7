WITH winners AS ${latest_lines}
SELECT *, if(id IN (SELECT id FROM flights), 'updated', 'inserted') AS origin FROM winners
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM flights WHERE id NOT IN (SELECT id FROM winners)
