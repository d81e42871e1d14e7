SELECT partition_no, partition_offset + 1 AS first_missing, lead(partition_offset) OVER log - 1 AS last_missing,
       last_missing - partition_offset AS missing_count, make_timestamp(epoch_us(received_at)) AS last_seen_at,
       make_timestamp(epoch_us(lead(received_at) OVER log)) AS resumed_at
FROM visit_messages
WINDOW log AS (PARTITION BY partition_no ORDER BY partition_offset, received_at)
QUALIFY missing_count > 0
