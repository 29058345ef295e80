WITH ${topic_views}
SELECT campaign_id, count(*) AS total_count, coalesce(sum(duration), 0)::BIGINT AS total_seconds,
       max(end_timestamp) AS last_end, max(slot_start) AS updated_slot
FROM kept WHERE campaign_id IS NOT NULL GROUP BY campaign_id
