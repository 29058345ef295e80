WITH ${decoded},
consumed AS (FROM decoded),
${kept},
${live_report}
SELECT * EXCLUDE (written_in) FROM report
