-- The first arrival of each observation.
SELECT * FROM $valid_messages QUALIFY message_id = min(message_id) OVER (PARTITION BY city_id, dt)
