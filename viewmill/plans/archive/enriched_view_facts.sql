WITH ${views}
SELECT view_id, banner_id, campaign_id, network_id, campaign_name, duration AS view_duration,
       strftime(end_timestamp, '%Y-%m-%d_%H-%M-00') AS minute_timestamp
FROM views JOIN campaigns USING (campaign_id)
