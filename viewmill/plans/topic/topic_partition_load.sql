WITH minutes AS (
    SELECT msg_partition, date_trunc('minute', make_timestamp(epoch_us(msg_timestamp))) AS minute_start,
           count(*) AS record_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           coalesce(max(octet_length(msg_value)), 0) AS largest_value_bytes
    FROM view_messages GROUP BY 1, 2
)
SELECT *,
       record_count / (
           sum(record_count) OVER (PARTITION BY minute_start)
           / (SELECT count(DISTINCT msg_partition) FROM view_messages)
       ) AS load_ratio
FROM minutes
