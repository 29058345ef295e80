WITH ${topic_views},
${entries},
minutes AS (
    SELECT campaign_id, time_bucket(INTERVAL 10 MINUTE, minute_start) AS window_start, count(*) AS views
    FROM topic_views GROUP BY campaign_id, minute_start
),
networks AS (SELECT campaign_id, min(network_id) AS network_id FROM current_entries GROUP BY campaign_id)
SELECT network_id, window_start,
       count(*) AS campaign_minutes, sum(views)::BIGINT AS total_count, max(views) AS peak_count
FROM minutes JOIN networks USING (campaign_id)
WHERE network_id IS NOT NULL
  AND window_start + INTERVAL 10 MINUTE <= (SELECT max(end_timestamp) FROM topic_views) - INTERVAL 10 SECOND
GROUP BY network_id, window_start
