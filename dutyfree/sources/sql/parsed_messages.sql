-- Every message with its JSON object, if it is one, and the visit read from that.
WITH decoded AS (SELECT *, try(decode(value)) AS body FROM visit_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM decoded
)
SELECT message_id, partition_no, partition_offset, make_timestamp(epoch_us(received_at)) AS received_at,
       value, object,
       object ->> 'category' AS category,
       CASE WHEN regexp_full_match(object ->> 'date_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(object ->> 'date_time', '%Y-%m-%d %H:%M:%S') END AS date_time,
       object ->> 'type' AS type,
       CASE WHEN json_type(object, 'pid') IN ('BIGINT', 'UBIGINT') THEN try_cast(object ->> 'pid' AS INT) END AS pid,
       object ->> 'state' AS state,
       coalesce(object ->> 'sub_cat', object ->> 'sub_category') AS sub_cat,
       object ->> 'ip_address' AS ip_address
FROM objects
