WITH ${views},
loaded AS (
    SELECT *,
           CASE WHEN received_at < '2025-03-10' THEN 1 WHEN received_at < '2025-03-14' THEN 2 ELSE 3 END
               AS load_no
    FROM views WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL
)
SELECT campaign_id, date_trunc('hour', end_timestamp) AS hour_start, count(*) AS total_count,
       ${mean_duration} AS avg_duration, min(load_no) AS first_load, max(load_no) AS last_load
FROM loaded GROUP BY 1, 2
