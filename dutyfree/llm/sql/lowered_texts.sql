-- The documents and the benchmark's items, with A-Z in lower case.
SELECT doc_id, item_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM (FROM documents UNION ALL BY NAME FROM benchmark)
