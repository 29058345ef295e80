WITH ${views},
${topic_views}
SELECT * EXCLUDE (duration), 'archive' AS origin FROM views
UNION ALL
SELECT view_id, start_timestamp, end_timestamp, banner_id, campaign_id, msg_timestamp, 'topic'
FROM kept ANTI JOIN views USING (view_id)
