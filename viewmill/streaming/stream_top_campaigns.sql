WITH ${topic_views},
counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, end_timestamp) AS window_start, campaign_id, count(*) AS view_count
    FROM topic_views GROUP BY 1, 2
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, campaign_id))::INTEGER
           AS campaign_rank,
       campaign_id, view_count, view_count / sum(view_count) OVER (PARTITION BY window_start) AS view_share
FROM counts
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(end_timestamp) FROM topic_views) - INTERVAL 10 SECOND
QUALIFY campaign_rank <= 10
