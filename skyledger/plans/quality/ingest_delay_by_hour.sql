WITH delays AS (
    SELECT min(received_at) AS arrived_at, epoch_us(arrived_at) // 1000 - dt * 1000 AS delay
    FROM $valid_messages
    GROUP BY city_id, dt
)
SELECT
    to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
    count(*) AS observations,
    list(delay ORDER BY delay)[ceil(0.5 * count(*))::INT] AS p50_delay_ms,
    list(delay ORDER BY delay)[ceil(0.95 * count(*))::INT] AS p95_delay_ms,
    list(delay ORDER BY delay)[ceil(0.99 * count(*))::INT] AS p99_delay_ms,
    max(delay) AS max_delay_ms,
    count(*) FILTER (delay > 600000) AS beyond_watermark,
    count(*) FILTER (delay < 0) AS ahead_of_clock
FROM delays
GROUP BY hour_start
