SELECT message_id, partition_no, partition_offset,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            WHEN date_time IS NULL THEN 'bad_time'
            WHEN pid IS NULL AND json_type(object, 'pid') <> 'NULL' THEN 'bad_pid' END AS reason,
       hex(value) AS value_hex
FROM ${parsed_messages}
WHERE reason IS NOT NULL
