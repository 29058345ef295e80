WITH ${views}
SELECT later.view_id, campaign_id, banner_id, count(*) AS earlier_matches,
       first(earlier.view_id ORDER BY earlier.received_at, earlier.view_id) AS original_view_id
FROM views AS later JOIN views AS earlier USING (campaign_id, banner_id)
WHERE abs(epoch_us(later.start_timestamp) - epoch_us(earlier.start_timestamp)) <= 2000000
  AND abs(epoch_us(later.end_timestamp) - epoch_us(earlier.end_timestamp)) <= 2000000
  AND (earlier.received_at, earlier.view_id) < (later.received_at, later.view_id)
GROUP BY 1, 2, 3
