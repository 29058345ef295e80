${entries},
-- The report on the kept records, with one delivery per slot of the consumed ones.
watermarks AS (
    SELECT slot_start,
           (SELECT max(end_timestamp) FROM kept
            WHERE campaign_id IS NOT NULL AND kept.slot_start < slots.slot_start
           ) - INTERVAL 10 SECOND AS watermark
    FROM (SELECT DISTINCT slot_start FROM consumed) AS slots
),
judged AS (
    SELECT kept.*, coalesce(minute_start + INTERVAL 1 MINUTE <= earlier_watermark, false) AS is_late
    FROM kept JOIN (
        SELECT slot_start, lag(watermark) OVER (ORDER BY slot_start) AS earlier_watermark FROM watermarks
    ) USING (slot_start)
),
minutes AS (
    SELECT *,
           (SELECT min(slot_start) FROM watermarks
            WHERE minute_start + INTERVAL 1 MINUTE <= watermark) AS written_in
    FROM (
        SELECT campaign_id, minute_start, ${mean_duration} AS avg_duration, count(view_id) AS total_count
        FROM judged WHERE NOT is_late GROUP BY campaign_id, minute_start
    )
),
report AS (
    SELECT campaign_id, network_id, strftime(minute_start, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
           avg_duration, total_count, written_in
    FROM minutes JOIN current_entries USING (campaign_id)
    WHERE written_in IS NOT NULL
)
