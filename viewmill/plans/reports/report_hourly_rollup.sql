WITH ${archive_report}
SELECT campaign_id, network_id,
       date_trunc('hour', strptime(minute_timestamp, '%Y-%m-%d_%H-%M-%S')) AS hour_start,
       count(*) AS active_minutes, sum(total_count)::BIGINT AS total_count,
       max(total_count) AS peak_minute_count,
       sum(avg_duration * total_count) / nullif(sum(total_count) FILTER (avg_duration IS NOT NULL), 0)
           AS avg_duration
FROM (SELECT DISTINCT * FROM report) GROUP BY 1, 2, 3
