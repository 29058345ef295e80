${kept},
${entries},
-- The report on the consumed records as one delivery.
minutes AS (
    SELECT campaign_id, minute_start, ${mean_duration} AS avg_duration, count(view_id) AS total_count
    FROM kept
    WHERE minute_start >= '1970-01-01'
      AND minute_start + INTERVAL 1 MINUTE
          <= (SELECT max(end_timestamp) FROM kept WHERE campaign_id IS NOT NULL) - INTERVAL 10 SECOND
    GROUP BY campaign_id, minute_start
),
report AS (
    SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
           avg_duration, total_count
    FROM minutes JOIN current_entries USING (campaign_id)
)
