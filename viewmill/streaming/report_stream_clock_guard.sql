WITH view_messages AS (FROM main.view_messages UNION ALL BY NAME FROM fast_clock_messages),
${decoded},
consumed AS (FROM decoded),
kept AS (
    FROM consumed WHERE end_timestamp IS NULL OR end_timestamp <= msg_timestamp + INTERVAL 5 SECOND
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
),
${live_report}
SELECT * EXCLUDE (written_in) FROM report
