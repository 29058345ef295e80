WITH ${views},
${networks}
SELECT CASE grouping(network_id, campaign_id, view_day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'campaign' WHEN 3 THEN 'network' ELSE 'overall'
       END AS total_level,
       network_id, campaign_id, view_day, count(*) AS view_count, count(DISTINCT banner_id) AS banner_count,
       ${mean_duration} AS avg_duration
FROM (SELECT *, end_timestamp::DATE AS view_day FROM views) JOIN networks USING (campaign_id)
WHERE view_day IS NOT NULL
GROUP BY ROLLUP (network_id, campaign_id, view_day) HAVING count(*) > 0
