WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report},
complete AS (
    SELECT campaign_id, minute_start, count(view_id) AS full_count, ${mean_duration} AS full_avg
    FROM judged GROUP BY 1, 2 HAVING bool_or(is_late)
)
SELECT campaign_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       coalesce(total_count, 0) AS live_count, avg_duration AS live_avg, full_count, full_avg
FROM complete LEFT JOIN minutes USING (campaign_id, minute_start)
WHERE campaign_id IN (SELECT campaign_id FROM current_entries)
