WITH ${decoded},
usable AS (
    SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY slot_start) AS delivery_no FROM decoded)
    WHERE view_id IS NOT NULL AND end_timestamp IS NOT NULL
)
SELECT view_id, start_timestamp, end_timestamp, banner_id, campaign_id
FROM usable
WHERE coalesce(
    end_timestamp > (
        SELECT max(end_timestamp) FROM usable AS older WHERE older.delivery_no <= usable.delivery_no - 2
    ) - INTERVAL 10 MINUTE,
    true
)
QUALIFY row_number() OVER (PARTITION BY view_id, end_timestamp ORDER BY msg_timestamp) = 1
