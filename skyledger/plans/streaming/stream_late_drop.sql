WITH messages AS (
    SELECT *, to_timestamp(floor((epoch(received_at) + 25200) / 21600) * 21600 - 25200) AS delivery_start
    FROM $valid_messages
),
deliveries AS (
    SELECT delivery_start, to_timestamp(max(max(dt)) OVER (
        ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 600) AS watermark
    FROM messages
    GROUP BY delivery_start
),
judged AS (
    SELECT
        *,
        coalesce(observed_at <= watermark, false) AS late,
        row_number() OVER (PARTITION BY city_id, dt ORDER BY delivery_start, message_id) = 1 AS is_first
    FROM messages JOIN deliveries USING (delivery_start)
)
SELECT
    delivery_start,
    watermark,
    count(*) AS valid_messages,
    count(*) FILTER (late) AS late_messages,
    count(*) FILTER (NOT late AND NOT is_first) AS repeated_messages,
    count(*) FILTER (NOT late AND is_first) AS written_rows
FROM judged
GROUP BY ALL
