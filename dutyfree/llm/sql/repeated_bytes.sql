-- A byte is two hexadecimal digits here, and a window a hundred.
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents),
places AS (SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(byte, '') OVER ahead AS content
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
starts AS (
    SELECT * EXCLUDE content, strlen(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
    FROM windows
),
bytes AS (
    SELECT *, bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS is_removed,
           bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
