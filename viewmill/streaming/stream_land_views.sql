WITH ${decoded}
SELECT msg_partition, msg_offset,
       CASE WHEN view_id IS NULL OR end_timestamp IS NULL OR campaign_id IS NULL
            THEN 'quarantine' ELSE 'views' END AS destination,
       view_id, start_timestamp, end_timestamp, banner_id, campaign_id, msg_timestamp AS received_at
FROM decoded
