networks AS (
    SELECT campaign_id, min(network_id) AS network_id
    FROM campaigns WHERE network_id IS NOT NULL GROUP BY campaign_id
)
