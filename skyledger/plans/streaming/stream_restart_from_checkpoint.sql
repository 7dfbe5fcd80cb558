WITH messages AS (
    SELECT *, if(received_at < TIMESTAMPTZ '2024-06-10 12:00:00+07', 1, 2) AS run FROM $valid_messages
)
SELECT city_id, observed_at, local_date, min(run) AS first_run
FROM messages
WHERE run = 1 OR (dt <= (SELECT max(dt) - 600 FROM messages WHERE run = 1)) IS NOT TRUE
GROUP BY ALL
