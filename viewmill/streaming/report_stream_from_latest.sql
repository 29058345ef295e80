WITH ${decoded},
consumed AS (SELECT * FROM decoded WHERE msg_timestamp >= '2025-03-17 00:20:00'),
${whole_report}
SELECT * FROM report
