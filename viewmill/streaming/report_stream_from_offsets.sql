WITH ${decoded},
consumed AS (
    SELECT * FROM decoded
    WINDOW own AS (PARTITION BY msg_partition)
    QUALIFY msg_offset >= (min(msg_offset::HUGEINT) OVER own + max(msg_offset) OVER own) // 2
),
${whole_report}
SELECT * FROM report
