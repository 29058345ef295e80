WITH ${decoded},
consumed AS (SELECT * FROM decoded WHERE slot_start <> '2025-03-17 00:20:00'),
${kept},
${live_report}
SELECT * EXCLUDE (written_in) FROM report
