WITH ${views}
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, banner_id))::INTEGER AS banner_rank,
       banner_id, count(*) AS view_count,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS view_share,
       ${mean_duration} AS avg_duration
FROM views WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL
GROUP BY campaign_id, banner_id
QUALIFY banner_rank <= 5
