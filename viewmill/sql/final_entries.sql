${entries},
final_entries AS (
    SELECT * FROM entries JOIN files USING (saved_at)
    WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY saved_at, campaign_id ORDER BY line_no DESC) = 1
)
