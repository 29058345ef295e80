${records},
first_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY view_id
        ORDER BY received_at, start_timestamp NULLS LAST, end_timestamp NULLS LAST,
                 banner_id NULLS LAST, campaign_id NULLS LAST
    ) = 1
),
views AS (SELECT * FROM first_records WHERE view_id IS NOT NULL)
