WITH ${decoded},
consumed AS (FROM decoded),
${whole_report}
SELECT * FROM report
