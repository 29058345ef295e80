${payloads},
-- Times without a zone are ahead of UTC by the interval in sender_offset.
fields AS (
    SELECT *,
           CASE WHEN json_type(payload, '$.view_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN payload ->> '$.view_id'
           END AS view_id,
           CASE WHEN json_type(payload, '$.start_timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp((payload ->> '$.start_timestamp')::BIGINT * 1000000)
                WHEN regexp_matches(payload ->> '$.start_timestamp', 'T.*[-+Z]')
                THEN make_timestamp(epoch_us(try_cast(payload ->> '$.start_timestamp' AS TIMESTAMPTZ)))
                ELSE try_cast(payload ->> '$.start_timestamp' AS TIMESTAMP) - (FROM sender_offset)
           END AS start_timestamp,
           CASE WHEN json_type(payload, '$.end_timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp((payload ->> '$.end_timestamp')::BIGINT * 1000000)
                WHEN regexp_matches(payload ->> '$.end_timestamp', 'T.*[-+Z]')
                THEN make_timestamp(epoch_us(try_cast(payload ->> '$.end_timestamp' AS TIMESTAMPTZ)))
                ELSE try_cast(payload ->> '$.end_timestamp' AS TIMESTAMP) - (FROM sender_offset)
           END AS end_timestamp,
           CASE WHEN json_type(payload, '$.banner_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.banner_id' AS INTEGER)
           END AS banner_id,
           CASE WHEN json_type(payload, '$.campaign_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.campaign_id' AS INTEGER)
           END AS campaign_id
    FROM payloads
),
decoded AS (
    SELECT *,
           (floor(epoch(end_timestamp)) - floor(epoch(start_timestamp)))::BIGINT AS duration,
           date_trunc('minute', end_timestamp) AS minute_start,
           time_bucket(INTERVAL 10 MINUTE, msg_timestamp) AS slot_start
    FROM fields
)
