WITH ${views}
SELECT * EXCLUDE (duration) FROM first_records
