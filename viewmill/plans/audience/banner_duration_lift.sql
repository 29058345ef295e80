WITH ${views},
counted AS (
    SELECT * FROM views WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL AND duration BETWEEN 1 AND 1800
),
compared AS (
    SELECT campaign_id, banner_id,
           count(*) OVER own AS banner_views, count(*) OVER rest AS rest_views,
           avg(duration) OVER own AS banner_mean, avg(duration) OVER rest AS rest_mean,
           var_samp(duration) OVER own AS banner_variance, var_samp(duration) OVER rest AS rest_variance
    FROM counted
    WINDOW own AS (PARTITION BY campaign_id, banner_id),
           rest AS (
               PARTITION BY campaign_id ORDER BY banner_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           )
    QUALIFY row_number() OVER own = 1
)
SELECT * EXCLUDE (banner_variance, rest_variance), banner_mean / rest_mean AS lift,
       sqrt(banner_variance / banner_views + rest_variance / rest_views) AS standard_error
FROM compared WHERE banner_views >= 2 AND rest_views >= 2
