${views},
minutes AS (
    SELECT campaign_id, date_trunc('minute', end_timestamp) AS minute_start,
           ${mean_duration} AS avg_duration, count(view_id) AS total_count
    FROM first_records WHERE end_timestamp IS NOT NULL GROUP BY 1, 2
),
report AS (
    SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
           avg_duration, total_count
    FROM minutes JOIN campaigns USING (campaign_id)
)
