WITH ${entries},
listed AS (
    SELECT file_no, campaign_id, count(*) AS lines, count(DISTINCT network_id) AS networks
    FROM entries JOIN files USING (saved_at) WHERE campaign_id IS NOT NULL GROUP BY 1, 2
),
lost AS (SELECT file_no + 1 AS file_no, campaign_id FROM listed EXCEPT SELECT file_no, campaign_id FROM listed)
SELECT saved_at,
       (SELECT count(*) FROM entries WHERE saved_at = files.saved_at) AS data_rows,
       (SELECT count(*) FROM entries
        WHERE saved_at = files.saved_at AND (network_id IS NULL OR campaign_id IS NULL)) AS bad_rows,
       (SELECT count(*) FROM listed WHERE file_no = files.file_no) AS campaign_count,
       (SELECT count(*) FROM listed WHERE file_no = files.file_no AND lines > 1) AS repeated_campaigns,
       (SELECT count(*) FROM listed WHERE file_no = files.file_no AND networks > 1) AS conflicting_campaigns,
       (SELECT count(*) FROM lost WHERE file_no = files.file_no) AS lost_campaigns
FROM files
