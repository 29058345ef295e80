${decoded},
consumed AS (SELECT * FROM decoded WHERE view_id IS NOT NULL),
${kept},
topic_views AS (SELECT * FROM kept WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL)
