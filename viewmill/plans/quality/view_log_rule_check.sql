WITH ${records},
outcomes AS (
    SELECT received_at::DATE AS received_day,
           regexp_full_match(replace(view_id, '-', ''), '[0-9a-fA-F]{32}') AS view_id_is_uuid,
           start_timestamp <= end_timestamp AS start_not_after_end,
           end_timestamp <= received_at AS end_not_after_receipt,
           banner_id BETWEEN 1 AND 100000 AS banner_in_range,
           campaign_id IN (SELECT campaign_id FROM campaigns) AS campaign_listed
    FROM records
)
SELECT received_day, rule_name, count(*) AS checked_rows, count(*) FILTER (holds IS NOT TRUE) AS failed_rows
FROM outcomes UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (received_day))))
GROUP BY 1, 2
