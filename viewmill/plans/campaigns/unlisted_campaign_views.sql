WITH ${views},
${final_entries},
dated AS (
    SELECT campaign_id, end_timestamp, saved_at FROM views ASOF LEFT JOIN files ON end_timestamp >= saved_at
    WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL
),
listings AS (
    SELECT campaign_id, min(saved_at) AS first_listed, max(saved_at) AS last_listed FROM final_entries GROUP BY 1
)
SELECT campaign_id,
       CASE WHEN first_listed IS NULL THEN 'never_listed'
            WHEN end_timestamp < first_listed THEN 'not_yet_listed'
            WHEN end_timestamp < last_listed THEN 'dropped_for_a_time'
            ELSE 'no_longer_listed'
       END AS cause,
       count(*) AS view_count, min(end_timestamp) AS first_end, max(end_timestamp) AS last_end
FROM dated ANTI JOIN final_entries USING (saved_at, campaign_id) LEFT JOIN listings USING (campaign_id)
GROUP BY 1, 2
