WITH RECURSIVE
split_lines AS (
    SELECT make_timestamp(epoch_us(saved_at)) AS saved_at, line_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields,
           trim(line_text, ' ') = '' AS is_blank
    FROM campaign_files
),
files AS (
    SELECT saved_at, row_number() OVER (ORDER BY saved_at) AS file_no,
           coalesce(max([lower(field) FOR field IN fields]) FILTER (line_no = 1), []) AS names
    FROM split_lines GROUP BY saved_at
),
entries AS (
    SELECT saved_at, line_no,
           try_cast(regexp_extract(fields[list_position(names, 'network_id')], '^[-+]?[0-9]+$') AS INT) AS network_id,
           try_cast(regexp_extract(fields[list_position(names, 'campaign_id')], '^[-+]?[0-9]+$') AS INT) AS campaign_id,
           nullif(fields[list_position(names, 'campaign_name')], '') AS campaign_name
    FROM split_lines JOIN files USING (saved_at)
    WHERE line_no <> 1 AND NOT is_blank
),
described AS (
    SELECT file_no, saved_at,
           list_sort([name FOR name IN names IF name IN ('campaign_id', 'campaign_name', 'network_id')])
               IN (['campaign_id', 'network_id'], ['campaign_id', 'campaign_name', 'network_id']) AS has_header,
           (SELECT list(DISTINCT campaign_id) FROM entries
            WHERE saved_at = files.saved_at AND campaign_id IS NOT NULL) AS ids
    FROM files
),
saves AS (
    SELECT 0::BIGINT AS file_no, NULL::VARCHAR AS verdict, NULL::TIMESTAMP AS released_at
    UNION ALL
    SELECT file_no, verdict, CASE WHEN verdict = 'released' THEN saved_at ELSE released_at END
    FROM (
        SELECT fresh.file_no, fresh.saved_at, saves.released_at,
               CASE WHEN NOT fresh.has_header THEN 'bad_header'
                    WHEN fresh.ids IS NULL THEN 'empty'
                    WHEN 4 * len(list_intersect(in_force.ids, fresh.ids)) < 3 * len(in_force.ids) THEN 'shrunk'
                    ELSE 'released'
               END AS verdict
        FROM saves
        JOIN described AS fresh ON fresh.file_no = saves.file_no + 1
        LEFT JOIN described AS in_force ON in_force.saved_at = saves.released_at
    )
)
SELECT files.saved_at, verdict, released_at, line_no, network_id, campaign_id, campaign_name
FROM saves JOIN files USING (file_no) LEFT JOIN entries ON entries.saved_at = released_at
