WITH ${views},
counted AS (
    SELECT campaign_id, date_trunc('hour', end_timestamp) AS own_hour, duration
    FROM views WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL
),
grid AS (
    SELECT campaign_id, view_day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT campaign_id, own_hour::DATE AS view_day FROM counted)
)
SELECT campaign_id, hour_start, count(*) FILTER (own_hour = hour_start) AS view_count,
       count(own_hour) AS trailing_count, ${mean_duration} AS trailing_avg_duration
FROM grid
LEFT JOIN (SELECT *, own_hour + to_hours(unnest(range(24))) AS hour_start FROM counted)
USING (campaign_id, hour_start)
GROUP BY 1, 2
