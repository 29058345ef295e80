WITH receipts AS (
    SELECT view_id, epoch_us(received_at) AS micros, min(micros) OVER (PARTITION BY view_id) AS first_micros
    FROM view_log WHERE view_id IS NOT NULL
),
ids AS (SELECT DISTINCT view_id, first_micros FROM receipts)
SELECT horizon_seconds,
       (SELECT count(*) - count(DISTINCT view_id) FROM receipts) AS repeat_rows,
       (SELECT count(*) FROM receipts WHERE micros >= first_micros + horizon_micros) AS missed_repeats,
       (SELECT coalesce(max(held), 0) FROM (
            SELECT sum(change) OVER (ORDER BY micros) AS held
            FROM (SELECT first_micros AS micros, 1 AS change FROM ids
                  UNION ALL SELECT first_micros + horizon_micros, -1 FROM ids)
       ))::BIGINT AS peak_ids
FROM (
    SELECT horizon_seconds, horizon_seconds::BIGINT * 1000000 AS horizon_micros
    FROM (SELECT unnest([10, 60, 600, 3600, 86400, 259200]) AS horizon_seconds)
)
