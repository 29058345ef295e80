-- The first record of each view_id among those consumed.
kept AS (
    SELECT * FROM consumed
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
)
