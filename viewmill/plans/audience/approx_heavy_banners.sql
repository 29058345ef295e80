SELECT banner_id, count(*) AS estimated_rows
FROM view_log WHERE banner_id IS NOT NULL GROUP BY banner_id
HAVING count(*) * 500 >= (SELECT count(banner_id) FROM view_log)
