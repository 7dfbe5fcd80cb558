WITH responses AS (
    SELECT DISTINCT response_id, fetched_at, body.id AS city_id, body.dt AS dt
    FROM api_responses
    WHERE http_status < 400 AND body.id IS NOT NULL AND body.dt IS NOT NULL
)
SELECT
    response_id,
    r.city_id,
    to_timestamp(r.dt) AS observed_at,
    count(message_id) AS matching_messages,
    min(received_at) AS first_received_at
FROM responses r LEFT JOIN $valid_messages m
    ON m.city_id = r.city_id AND m.dt = r.dt AND received_at BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTE
GROUP BY ALL
