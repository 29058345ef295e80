WITH ${decoded}
SELECT msg_partition, msg_offset, view_id, start_timestamp, end_timestamp, banner_id, campaign_id FROM decoded
