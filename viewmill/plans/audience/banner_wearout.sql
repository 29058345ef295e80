WITH ${views},
aged AS (
    SELECT *, (end_timestamp::DATE - min(end_timestamp::DATE) OVER banner)::INTEGER AS age_days
    FROM views
    WHERE campaign_id IS NOT NULL AND banner_id BETWEEN 1 AND 100000 AND duration BETWEEN 1 AND 1800
    WINDOW banner AS (PARTITION BY campaign_id, banner_id)
),
compared AS (
    SELECT *, avg(duration) FILTER (age_days = 0) OVER (PARTITION BY campaign_id, banner_id) AS first_day_mean FROM aged
)
SELECT campaign_id, age_days, count(DISTINCT banner_id) AS banner_count, count(*) AS view_count,
       ${mean_duration} AS avg_duration, sum(duration) / sum(first_day_mean) AS relative_duration
FROM compared GROUP BY 1, 2
