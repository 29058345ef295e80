sender_offset AS (SELECT INTERVAL 0 MINUTE),
${decoded_with_offset}
