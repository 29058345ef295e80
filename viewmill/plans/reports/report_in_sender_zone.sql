WITH sender_offset AS (SELECT INTERVAL 330 MINUTE),
${decoded_with_offset},
consumed AS (FROM decoded),
${kept},
${entries},
hours AS (
    SELECT campaign_id, date_trunc('hour', end_timestamp) AS hour_start,
           ${mean_duration} AS avg_duration, count(view_id) AS total_count
    FROM kept WHERE end_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT campaign_id, network_id,
       strftime(hour_start + (FROM sender_offset), '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       avg_duration, total_count
FROM hours JOIN current_entries USING (campaign_id)
