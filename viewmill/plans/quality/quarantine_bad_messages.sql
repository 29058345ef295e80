WITH ${decoded},
${entries},
judged AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL OR regexp_full_match(try(decode(msg_value)), '[ \t\r\n]*') THEN 'empty'
                WHEN payload IS NULL THEN 'not_object'
                WHEN view_id IS NULL THEN 'no_view_id'
                WHEN end_timestamp IS NULL THEN 'no_end'
                WHEN start_timestamp IS NULL THEN 'no_start'
                WHEN campaign_id IS NULL THEN 'no_campaign'
                WHEN NOT EXISTS (FROM current_entries WHERE campaign_id = decoded.campaign_id)
                THEN 'unknown_campaign'
                WHEN duration < 0 THEN 'negative_duration'
           END AS reason,
           msg_value
    FROM decoded
)
SELECT * FROM judged WHERE reason IS NOT NULL
