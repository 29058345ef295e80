WITH ${views},
windows AS (
    SELECT window_seconds, campaign_id,
           make_timestamp(floor(epoch(end_timestamp) / window_seconds)::BIGINT * window_seconds * 1000000)
               AS window_start,
           ${mean_duration} AS avg_duration, count(view_id) AS total_count
    FROM (SELECT *, unnest([90, 420, 86400]) AS window_seconds FROM first_records)
    WHERE end_timestamp IS NOT NULL GROUP BY 1, 2, 3
)
SELECT window_seconds, campaign_id, network_id,
       strftime(window_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp, avg_duration, total_count
FROM windows JOIN campaigns USING (campaign_id)
