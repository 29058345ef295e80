WITH ${views},
counts AS (
    SELECT campaign_id, date_trunc('hour', end_timestamp) AS hour_start, count(*) AS views
    FROM views WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL GROUP BY 1, 2
),
campaign_days AS (
    SELECT campaign_id, unnest((SELECT list(DISTINCT received_at::DATE) FROM records)) AS observed_day
    FROM (SELECT DISTINCT campaign_id FROM counts)
),
hours AS (
    SELECT campaign_id, hour_start, coalesce(views, 0) AS view_count,
           (median(view_count) OVER (PARTITION BY campaign_id, hour(hour_start)))::DOUBLE AS usual_count
    FROM (SELECT campaign_id, observed_day + to_hours(unnest(range(24))) AS hour_start FROM campaign_days)
    LEFT JOIN counts USING (campaign_id, hour_start)
)
SELECT *, CASE WHEN view_count > usual_count THEN 'spike' ELSE 'drop' END AS direction
FROM hours WHERE (view_count - usual_count) ** 2 > 16 * (usual_count + 1)
