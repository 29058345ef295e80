WITH ${entries}
SELECT network_id, campaign_id, campaign_name FROM current_entries
