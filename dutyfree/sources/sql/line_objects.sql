-- Every line that is not blank, with its JSON object if it is one.
SELECT *, CASE WHEN json_valid(line_text) THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END AS object
FROM flight_lines
WHERE NOT regexp_full_match(line_text, ' *')
