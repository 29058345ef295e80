WITH ${salvaged}
SELECT * EXCLUDE (msg_timestamp) FROM salvaged
