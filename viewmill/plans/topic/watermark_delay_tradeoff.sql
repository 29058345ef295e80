WITH ${topic_views},
marked AS (
    SELECT campaign_id, minute_start,
           max(end_timestamp) OVER (
               ORDER BY floor(epoch(msg_timestamp)) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS high_mark
    FROM topic_views
)
SELECT delay_seconds, (SELECT count(*) FROM marked) AS view_count, count(campaign_id) AS lost_views,
       count(DISTINCT (campaign_id, minute_start)) FILTER (campaign_id IS NOT NULL) AS affected_groups
FROM (SELECT unnest([0, 10, 30, 60, 300, 900, 1800]) AS delay_seconds)
LEFT JOIN marked ON minute_start + INTERVAL 1 MINUTE <= high_mark - to_seconds(delay_seconds)
GROUP BY delay_seconds
