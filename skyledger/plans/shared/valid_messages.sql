-- The messages with a city and a time.
SELECT *, to_timestamp(dt) AS observed_at, timezone('Asia/Ho_Chi_Minh', to_timestamp(dt))::DATE AS local_date
FROM $parsed_messages
WHERE city_id IS NOT NULL AND dt IS NOT NULL
