WITH ${records}
SELECT view_id, count(*) AS copy_count,
       count(DISTINCT (start_timestamp, end_timestamp, banner_id, campaign_id)) AS variant_count,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (campaign_id, duration, date_trunc('minute', end_timestamp))) > 1 AS affects_report
FROM records WHERE view_id IS NOT NULL GROUP BY view_id HAVING count(*) > 1
