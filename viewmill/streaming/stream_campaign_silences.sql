WITH ${decoded},
signs AS (SELECT DISTINCT campaign_id, msg_timestamp AS silent_since FROM decoded WHERE campaign_id IS NOT NULL)
SELECT *, lead(silent_since) OVER (PARTITION BY campaign_id ORDER BY silent_since) AS resumed_at
FROM signs
QUALIFY coalesce(resumed_at, max(silent_since) OVER ()) > silent_since + INTERVAL 180 SECOND
