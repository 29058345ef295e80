WITH ${topic_views}
SELECT campaign_id, window_start, count(*) AS total_count, ${mean_duration} AS avg_duration
FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM topic_views)
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(end_timestamp) FROM topic_views) - INTERVAL 10 SECOND
GROUP BY campaign_id, window_start
