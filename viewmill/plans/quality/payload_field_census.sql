WITH ${payloads}
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
       END AS json_type,
       count(DISTINCT (msg_partition, msg_offset)) AS message_count,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       field.key IN ('view_id', 'start_timestamp', 'end_timestamp', 'banner_id', 'campaign_id') AS declared
FROM payloads, LATERAL json_each(payload) AS field
GROUP BY 1, 2
