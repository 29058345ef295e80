WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report},
deliveries AS (
    SELECT slot_start, watermark,
           (SELECT count(*) FROM consumed WHERE slot_start = watermarks.slot_start) AS input_records,
           (SELECT count(*) FROM kept WHERE slot_start = watermarks.slot_start) AS new_ids,
           (SELECT count(*) FROM report WHERE written_in = watermarks.slot_start) AS written_rows
    FROM watermarks
)
-- The log without elapsed_ms, which is measured.
SELECT (row_number() OVER (ORDER BY slot_start))::INTEGER AS delivery_no,
       input_records,
       (sum(new_ids) OVER (ORDER BY slot_start))::BIGINT AS known_ids,
       input_records - new_ids AS removed_repeats,
       date_trunc('millisecond', watermark) AS watermark_at,
       written_rows
FROM deliveries
