WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report}
SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       avg_duration, total_count
FROM minutes JOIN current_entries USING (campaign_id)
WHERE written_in IS NULL AND minute_start IS NOT NULL
