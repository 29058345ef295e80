WITH ${views},
expired AS (FROM views WHERE received_at < '2025-03-10'),
counted AS (
    SELECT 'expired view' AS kind, * FROM expired
    UNION ALL
    SELECT 'remaining view', * FROM views ANTI JOIN expired USING (view_id)
    UNION ALL
    SELECT 'remaining row', * FROM records ANTI JOIN expired USING (view_id) WHERE received_at >= '2025-03-10'
)
SELECT campaign_id, end_timestamp::DATE AS view_day,
       count(*) FILTER (kind = 'expired view') AS expired_views,
       count(duration) FILTER (kind = 'expired view') AS expired_durations,
       coalesce(sum(duration) FILTER (kind = 'expired view'), 0)::BIGINT AS expired_seconds,
       count(*) FILTER (kind = 'remaining view') AS remaining_views,
       count(*) FILTER (kind = 'remaining row') AS remaining_rows
FROM counted
GROUP BY ALL
