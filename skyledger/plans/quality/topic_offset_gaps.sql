SELECT
    topic_partition,
    lag(topic_offset) OVER offsets + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    topic_offset - first_missing AS lost_messages,
    lag(received_at) OVER offsets AS received_before,
    received_at AS received_after
FROM (
    SELECT topic_partition, topic_offset, arg_min(received_at, message_id) AS received_at
    FROM weather_messages
    GROUP BY ALL
)
WINDOW offsets AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY lost_messages > 0
