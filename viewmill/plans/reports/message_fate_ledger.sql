WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report}
SELECT decoded.slot_start,
       CASE WHEN judged.msg_offset IS NULL THEN 'duplicate'
            WHEN judged.campaign_id IS NULL THEN 'no_campaign'
            WHEN judged.end_timestamp IS NULL THEN 'no_end'
            WHEN is_late THEN 'late'
            WHEN written_in IS NULL THEN 'pending'
            WHEN judged.campaign_id IN (SELECT campaign_id FROM current_entries) THEN 'reported'
            ELSE 'unknown_campaign'
       END AS fate,
       count(*) AS record_count
FROM decoded
LEFT JOIN judged ON judged.msg_partition = decoded.msg_partition AND judged.msg_offset = decoded.msg_offset
LEFT JOIN minutes ON minutes.campaign_id = judged.campaign_id AND minutes.minute_start = judged.minute_start
GROUP BY 1, 2
