WITH ${views},
minutes AS (
    SELECT campaign_id, minute_start, wait_seconds, count(*) AS views,
           count(*) FILTER (received_at < minute_start + to_seconds(60 + wait_seconds)) AS arrived
    FROM (SELECT *, date_trunc('minute', end_timestamp) AS minute_start FROM views),
         unnest([10, 60, 300, 1800, 3600, 86400, 345600]) AS waits(wait_seconds)
    WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT minute_start::DATE AS view_day, wait_seconds, sum(views)::BIGINT AS view_count,
       sum(arrived)::BIGINT AS arrived_views, count(*) AS campaign_minutes,
       count(*) FILTER (arrived = views) AS complete_minutes
FROM minutes GROUP BY 1, 2
