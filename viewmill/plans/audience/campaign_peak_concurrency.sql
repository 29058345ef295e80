WITH ${views},
changes AS (
    SELECT campaign_id, date_trunc('second', unnest([start_timestamp, end_timestamp])) AS instant,
           unnest([1, -1]) AS change
    FROM views WHERE campaign_id IS NOT NULL AND duration > 0
),
levels AS (
    SELECT campaign_id, instant, (sum(sum(change)) OVER in_order)::BIGINT AS open_views,
           date_diff('second', instant, lead(instant) OVER in_order) AS seconds
    FROM changes GROUP BY campaign_id, instant
    WINDOW in_order AS (PARTITION BY campaign_id ORDER BY instant)
)
SELECT campaign_id, max(open_views) AS peak_views, first(instant ORDER BY open_views DESC, instant) AS peak_at,
       (sum(seconds) FILTER (open_views > 0))::BIGINT AS covered_seconds
FROM levels GROUP BY campaign_id
