WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report}
SELECT * EXCLUDE (written_in), CASE WHEN written_in < '2025-03-17 00:30:00' THEN 1 ELSE 2 END AS run_no
FROM report
