WITH ${views},
${networks},
days AS (
    SELECT campaign_id, end_timestamp::DATE AS view_day, network_id, count(*) AS view_count
    FROM views JOIN networks USING (campaign_id) WHERE end_timestamp IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *,
       view_count / sum(view_count) OVER (PARTITION BY network_id, view_day) AS network_share,
       (rank() OVER (PARTITION BY network_id, view_day ORDER BY view_count DESC))::INTEGER AS network_rank,
       (SELECT coalesce(max(view_count), 0) FROM days AS earlier
        WHERE earlier.campaign_id = days.campaign_id AND earlier.view_day = days.view_day - 1
       ) AS previous_day_count,
       (sum(view_count) OVER (PARTITION BY campaign_id ORDER BY view_day))::BIGINT AS running_count
FROM days
