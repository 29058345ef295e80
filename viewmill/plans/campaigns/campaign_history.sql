WITH ${final_entries},
runs AS (
    SELECT *,
           file_no - row_number() OVER (PARTITION BY campaign_id, network_id, campaign_name ORDER BY file_no)
               AS run
    FROM final_entries
)
SELECT campaign_id, min(saved_at) AS valid_from,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS valid_to, network_id, campaign_name
FROM runs GROUP BY campaign_id, network_id, campaign_name, run
