WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report}
SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       avg_duration, total_count
FROM (
    SELECT *, (SELECT max(saved_at) FROM files WHERE saved_at < written_in + INTERVAL 10 MINUTE) AS saved_at
    FROM minutes
) JOIN entries USING (campaign_id, saved_at)
