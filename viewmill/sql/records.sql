-- The archive with times in UTC and each record's duration.
records AS (
    SELECT view_id,
           make_timestamp(epoch_us(start_timestamp)) AS start_timestamp,
           make_timestamp(epoch_us(end_timestamp)) AS end_timestamp,
           banner_id,
           campaign_id,
           make_timestamp(epoch_us(received_at)) AS received_at,
           (floor(epoch(end_timestamp)) - floor(epoch(start_timestamp)))::BIGINT AS duration
    FROM view_log
)
