WITH ${decoded},
consumed AS (
    FROM decoded WHERE view_id IS NOT NULL AND end_timestamp IS NOT NULL AND campaign_id IS NOT NULL
),
${kept},
${entries},
minutes AS (
    SELECT campaign_id, minute_start, ${mean_duration} AS avg_duration, count(*) AS total_count
    FROM kept GROUP BY campaign_id, minute_start
)
SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       avg_duration, total_count
FROM minutes JOIN current_entries USING (campaign_id)
