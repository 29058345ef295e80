SELECT msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER ascending - 1 AS last_missing,
       last_missing - msg_offset AS missing_count,
       make_timestamp(epoch_us(msg_timestamp)) AS before_at, lead(before_at) OVER ascending AS after_at
FROM view_messages
WINDOW ascending AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
