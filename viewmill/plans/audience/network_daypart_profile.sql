WITH ${views},
${networks},
localised AS (
    SELECT network_id, duration, timezone('America/New_York', timezone('UTC', end_timestamp)) AS local_end
    FROM views JOIN networks USING (campaign_id) WHERE end_timestamp IS NOT NULL
)
SELECT network_id, isodow(local_end)::INTEGER AS local_weekday, hour(local_end)::INTEGER AS local_hour,
       count(*) AS view_count, count(*) / sum(count(*)) OVER (PARTITION BY network_id) AS view_share,
       median(duration)::DOUBLE AS median_duration
FROM localised GROUP BY 1, 2, 3
