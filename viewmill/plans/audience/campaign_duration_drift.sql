WITH ${views},
counts AS (
    SELECT campaign_id, duration, count(*) FILTER (end_timestamp < '2025-03-10') AS earlier,
           count(*) FILTER (end_timestamp >= '2025-03-10') AS later
    FROM views WHERE campaign_id IS NOT NULL AND duration BETWEEN 1 AND 1800 GROUP BY 1, 2
),
gaps AS (
    SELECT campaign_id, duration,
           (sum(earlier) OVER whole)::BIGINT AS views_before, (sum(later) OVER whole)::BIGINT AS views_after,
           sum(earlier) OVER so_far * views_after - sum(later) OVER so_far * views_before AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY campaign_id), so_far AS (PARTITION BY campaign_id ORDER BY duration)
)
SELECT campaign_id, views_before, views_after, gap / (views_before * views_after) AS shift, duration AS at_seconds,
       abs(shift) > sqrt(-ln(0.01 / 2) / 2 * (1 / views_before + 1 / views_after)) AS drifted
FROM gaps WHERE views_before > 0 AND views_after > 0
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY abs(gap) DESC, duration) = 1
