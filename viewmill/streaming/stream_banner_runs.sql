WITH ${topic_views},
marked AS (
    SELECT campaign_id, banner_id, end_timestamp,
           end_timestamp > lag(end_timestamp) OVER in_order + INTERVAL 60 SECOND AS follows_gap
    FROM topic_views WHERE banner_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY campaign_id, banner_id ORDER BY end_timestamp)
),
numbered AS (
    SELECT *,
           count(*) FILTER (follows_gap) OVER (PARTITION BY campaign_id, banner_id ORDER BY end_timestamp) AS run
    FROM marked
)
SELECT campaign_id, banner_id,
       min(end_timestamp) AS first_end, max(end_timestamp) AS last_end, count(*) AS view_count
FROM numbered GROUP BY campaign_id, banner_id, run
HAVING last_end + INTERVAL 60 SECOND <= (SELECT max(end_timestamp) FROM marked) - INTERVAL 10 SECOND
