WITH ${archive_report}
SELECT * FROM report
