WITH ${views},
counts AS (
    SELECT campaign_id, count(view_id) AS view_count, count(*) - count(view_id) AS list_rows,
           count(DISTINCT network_id) AS network_count, max(end_timestamp) AS last_end
    FROM (FROM views UNION ALL BY NAME FROM campaigns)
    WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)
SELECT *,
       CASE WHEN list_rows = 0 THEN 'unlisted' WHEN list_rows > 1 THEN 'repeated'
            WHEN view_count = 0 THEN 'idle' ELSE 'ok' END AS coverage
FROM counts
