WITH ${final_entries},
kept AS (
    SELECT * FROM campaigns WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id ORDER BY network_id NULLS LAST, campaign_name NULLS LAST
    ) = 1
),
newest AS (SELECT * FROM final_entries WHERE next_at IS NULL)
SELECT newest.campaign_id, newest.network_id, newest.campaign_name,
       CASE WHEN kept.campaign_id IS NULL THEN 'inserted'
            WHEN kept.network_id IS DISTINCT FROM newest.network_id
              OR kept.campaign_name IS DISTINCT FROM newest.campaign_name THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM newest LEFT JOIN kept ON kept.campaign_id = newest.campaign_id
UNION ALL
SELECT campaign_id, network_id, campaign_name, 'retained' FROM kept ANTI JOIN newest USING (campaign_id)
