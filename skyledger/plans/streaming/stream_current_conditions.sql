SELECT
    city_id, message_id, observed_at, temperature_celsius, humidity_percent, wind_speed_mps, weather_condition,
    cities.city_name AS stored_name
FROM $clean_observations LEFT JOIN cities USING (city_id)
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY city_id)
