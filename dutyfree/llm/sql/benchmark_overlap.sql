WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, item_id,
           regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${lowered_texts}
),
places AS (SELECT *, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, item_id, n, place,
           list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM places
),
ngrams AS (SELECT item_id::VARCHAR AS item, phrase FROM ahead WHERE doc_id IS NULL AND len(phrase) = least(n, 10)),
lengths AS (SELECT DISTINCT len(phrase) AS length FROM ngrams),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(ngrams.phrase))) AS hit
    FROM (SELECT doc_id, place, phrase[:length] AS phrase FROM ahead, lengths) JOIN ngrams USING (phrase)
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
