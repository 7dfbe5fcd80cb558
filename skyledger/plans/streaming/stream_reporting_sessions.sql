WITH pauses AS (
    SELECT
        *,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY city_id ORDER BY received_at) AS pause
    FROM $valid_messages
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 7200e6) OVER (PARTITION BY city_id ORDER BY received_at) AS session FROM pauses
)
SELECT
    city_id,
    min(received_at) AS session_start,
    max(received_at) AS session_end,
    count(*) AS messages,
    session = max(session) OVER (PARTITION BY city_id)
        AND epoch_us(max(session_end) OVER ()) - epoch_us(session_end) > 7200e6 AS gone_silent
FROM numbered
GROUP BY city_id, session
