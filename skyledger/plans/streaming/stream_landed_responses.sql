SELECT
    body.id AS city_id,
    timezone('Asia/Ho_Chi_Minh', to_timestamp(body.dt))::DATE AS local_date,
    count(DISTINCT body.dt) AS observations,
    to_timestamp(min(body.dt)) AS first_observed_at,
    to_timestamp(max(body.dt)) AS last_observed_at
FROM api_responses
WHERE http_status < 400 AND body.id IS NOT NULL AND body.dt IS NOT NULL
GROUP BY ALL
