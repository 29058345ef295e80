WITH ${salvaged},
${entries},
recovered AS (
    SELECT campaign_id, date_trunc('minute', end_timestamp) AS minute_start,
           (floor(epoch(end_timestamp)) - floor(epoch(start_timestamp)))::BIGINT AS duration
    FROM salvaged
    ANTI JOIN (FROM decoded WHERE end_timestamp IS NOT NULL AND campaign_id IS NOT NULL) USING (view_id)
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY msg_timestamp, msg_partition, msg_offset, element_no) = 1
),
minutes AS (
    SELECT campaign_id, minute_start, ${mean_duration} AS avg_duration, count(*) AS total_count
    FROM recovered GROUP BY campaign_id, minute_start
)
SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       avg_duration, total_count
FROM minutes JOIN current_entries USING (campaign_id)
