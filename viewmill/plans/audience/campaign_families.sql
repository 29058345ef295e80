WITH RECURSIVE shown AS (
    SELECT DISTINCT campaign_id, CASE WHEN banner_id BETWEEN 1 AND 100000 THEN banner_id END AS banner_id
    FROM view_log WHERE campaign_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.campaign_id, b.campaign_id AS neighbour FROM shown AS a JOIN shown AS b USING (banner_id)
),
reached (campaign_id, origin) AS (
    SELECT campaign_id, campaign_id FROM shown
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (campaign_id) WHERE origin < neighbour
),
members AS (SELECT campaign_id, min(origin) AS family_id FROM reached GROUP BY campaign_id),
families AS (
    SELECT family_id, count(DISTINCT campaign_id) AS family_campaigns,
           count(DISTINCT banner_id) AS family_banners
    FROM members JOIN shown USING (campaign_id) GROUP BY family_id
)
SELECT campaign_id, family_id, family_campaigns, family_banners FROM members JOIN families USING (family_id)
