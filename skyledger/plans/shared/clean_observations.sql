-- The first arrival of each observation, rounded. Going through text rounds the shortest decimal form.
SELECT * REPLACE (
    round(latitude::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS latitude,
    round(longitude::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS longitude,
    round(temperature_celsius) AS temperature_celsius,
    round(feels_like_celsius) AS feels_like_celsius,
    round(temp_min_celsius) AS temp_min_celsius,
    round(temp_max_celsius) AS temp_max_celsius
)
FROM $precise_observations
QUALIFY message_id = min(message_id) OVER (PARTITION BY city_id, observed_at)
