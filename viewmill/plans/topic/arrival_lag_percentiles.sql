WITH ${views},
lags AS (
    SELECT campaign_id, (floor(epoch(received_at)) - floor(epoch(end_timestamp)))::BIGINT AS seconds
    FROM views WHERE campaign_id IS NOT NULL AND end_timestamp IS NOT NULL
)
SELECT campaign_id, count(*) AS view_count,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS lag_p50,
       list(seconds ORDER BY seconds)[(count(*) * 90 + 99) // 100] AS lag_p90,
       list(seconds ORDER BY seconds)[(count(*) * 99 + 99) // 100] AS lag_p99,
       max(seconds) AS lag_max, count(*) FILTER (seconds > 10) AS over_delay
FROM lags GROUP BY campaign_id
