WITH ${views}
SELECT campaign_id, threshold_seconds, count(*) AS view_count,
       count(*) FILTER (duration >= threshold_seconds) AS reached_count,
       reached_count / view_count AS reached_share
FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60, 300, 1800]) AS threshold_seconds FROM views)
WHERE campaign_id IS NOT NULL AND duration >= 0 GROUP BY 1, 2
