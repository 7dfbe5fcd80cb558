SELECT
    measurement_id, f.city_id, city_name, latitude, longitude, observed_at,
    observed_on AS local_date,
    temperature_celsius, humidity_percent, weather_condition,
    avg_temperature AS day_avg_temperature,
    total_rainfall AS day_total_rainfall,
    (temperature_celsius - avg_temperature)::DECIMAL(5, 1) AS temperature_deviation
FROM $stored_facts f
LEFT JOIN cities c ON c.city_id = f.city_id
LEFT JOIN weather_daily_aggregates a ON a.city_id = f.city_id AND aggregate_date = observed_on
