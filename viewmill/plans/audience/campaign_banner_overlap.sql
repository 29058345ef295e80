WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS banners
    FROM (SELECT DISTINCT campaign_id, banner_id FROM view_log WHERE banner_id BETWEEN 1 AND 100000)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_banners,
       a.banners AS banners_a, b.banners AS banners_b,
       count(*) / (a.banners + b.banners - count(*)) AS similarity
FROM shown AS a JOIN shown AS b ON a.banner_id = b.banner_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 4, 5
