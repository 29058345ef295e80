WITH ${views},
${networks},
seconds AS (
    SELECT network_id, view_id, start_timestamp + to_seconds(unnest(range(duration))) AS instant
    FROM views JOIN networks USING (campaign_id) WHERE duration BETWEEN 1 AND 1800
)
SELECT network_id, date_trunc('minute', instant) AS minute_start,
       count(DISTINCT view_id) AS open_views, count(*) AS watch_seconds
FROM seconds GROUP BY 1, 2
