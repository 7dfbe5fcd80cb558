SELECT
    city_id,
    observed_at,
    sent.received_at,
    sent.topic_partition,
    sent.topic_offset,
    round(temperature_celsius) AS temperature_celsius,
    count(DISTINCT (sent.topic_partition, sent.topic_offset)) OVER observation AS copies,
    (count(DISTINCT sent.topic_partition) OVER observation)::INT AS partition_count
FROM $precise_observations JOIN weather_messages sent USING (message_id)
WINDOW observation AS (PARTITION BY city_id, observed_at)
QUALIFY 1 = row_number() OVER (
    PARTITION BY city_id, observed_at ORDER BY sent.received_at, sent.topic_partition, sent.topic_offset, sent.payload
)
