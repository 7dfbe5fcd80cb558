SELECT
    message_id, topic_partition, topic_offset, received_at,
    CASE
        WHEN payload IS NULL OR regexp_full_match(hex(payload), '(20|09|0A|0D)*') THEN 'empty'
        WHEN NOT is_object THEN 'malformed'
        WHEN city_id IS NULL THEN 'no_city_id'
        ELSE 'no_time'
    END AS reason,
    octet_length(payload)::INT AS payload_bytes
FROM $parsed_messages
WHERE city_id IS NULL OR dt IS NULL
