-- Each record with its payload if that is a JSON object.
payloads AS (
    SELECT msg_partition, msg_offset, msg_value,
           make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS payload
    FROM (SELECT *, try(decode(msg_value)) AS text FROM view_messages)
)
