WITH ${views},
${final_entries},
newest AS (SELECT campaign_id, network_id AS network_now FROM final_entries WHERE next_at IS NULL),
dated AS (
    SELECT campaign_id, end_timestamp, saved_at FROM views ASOF LEFT JOIN files ON end_timestamp >= saved_at
    WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL
)
SELECT network_id, end_timestamp::DATE AS view_day, count(*) AS view_count,
       count(*) FILTER (network_id IS DISTINCT FROM network_now) AS moved_views
FROM dated LEFT JOIN final_entries USING (saved_at, campaign_id) LEFT JOIN newest USING (campaign_id)
GROUP BY 1, 2
