SELECT segments[1] AS category, make_timestamp(epoch_us(date_time)) AS date_time, segments[3] AS type,
       CASE WHEN len(segments) = 4 THEN try_cast(regexp_extract(segments[4], 'pid=([0-9]*)', 1) AS INT) END AS pid,
       state, segments[2] AS sub_cat, ip_address
FROM (SELECT *, regexp_extract_all(uri, '[^/]+') AS segments FROM page_requests)
