-- The data lines of every saved campaign file, and of the newest.
split_lines AS (
    SELECT make_timestamp(epoch_us(saved_at)) AS saved_at, line_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM campaign_files
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
entries AS (
    SELECT saved_at, line_no,
           try_cast(regexp_extract(fields[1], '^[-+]?[0-9]+$') AS INTEGER) AS network_id,
           try_cast(regexp_extract(fields[2], '^[-+]?[0-9]+$') AS INTEGER) AS campaign_id,
           nullif(fields[3], '') AS campaign_name
    FROM split_lines
),
files AS (
    SELECT saved_at,
           row_number() OVER (ORDER BY saved_at) AS file_no,
           lead(saved_at) OVER (ORDER BY saved_at) AS next_at
    FROM (SELECT DISTINCT make_timestamp(epoch_us(saved_at)) AS saved_at FROM campaign_files)
),
current_entries AS (SELECT * FROM entries WHERE saved_at = (SELECT max(saved_at) FROM files))
