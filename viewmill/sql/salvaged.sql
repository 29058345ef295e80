view_messages AS (FROM main.view_messages UNION ALL BY NAME FROM loose_messages),
${decoded},
-- Single quotes are understood here only in messages that use no others.
lost AS (
    SELECT msg_partition, msg_offset, msg_timestamp,
           CASE WHEN contains(raw, '"') THEN raw ELSE replace(raw, '''', '"') END AS text,
           CASE WHEN try(json_type(text)) = 'ARRAY' THEN text ->> '$[*]' ELSE [text] END AS parts
    FROM (SELECT *, try(decode(msg_value)) AS raw FROM decoded)
    WHERE view_id IS NULL OR end_timestamp IS NULL OR campaign_id IS NULL
),
elements AS (
    SELECT * EXCLUDE (part), CASE WHEN try(json_type(part)) = 'OBJECT' THEN part END AS element
    FROM (SELECT * EXCLUDE (text, parts), generate_subscripts(parts, 1)::INTEGER AS element_no, unnest(parts) AS part
          FROM lost)
),
texts AS (
    SELECT msg_partition, msg_offset, msg_timestamp, element_no, lower(field.key) AS name, field.value ->> '$' AS text
    FROM elements, json_each(element) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, element_no, name ORDER BY field.id) = 1
),
readings AS (
    SELECT *,
           try_cast(regexp_extract(text, '^(-?[0-9]{1,10})(\.0+)?$', 1) AS BIGINT) AS number,
           CASE WHEN number IS NOT NULL THEN make_timestamp(number * 1000000)
                WHEN regexp_matches(text, 'T.*[-+Z]') THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ)))
                ELSE try_cast(text AS TIMESTAMP)
           END AS instant
    FROM texts
),
salvaged AS (
    SELECT msg_partition, msg_offset, msg_timestamp, element_no,
           max(text) FILTER (name = 'view_id') AS view_id,
           max(instant) FILTER (name = 'start_timestamp') AS start_timestamp,
           max(instant) FILTER (name = 'end_timestamp') AS end_timestamp,
           try_cast(max(number) FILTER (name = 'banner_id') AS INTEGER) AS banner_id,
           try_cast(max(number) FILTER (name = 'campaign_id') AS INTEGER) AS campaign_id
    FROM readings GROUP BY ALL
    HAVING view_id IS NOT NULL AND end_timestamp IS NOT NULL AND campaign_id IS NOT NULL
)
