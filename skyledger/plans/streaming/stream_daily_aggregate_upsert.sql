SELECT
    city_id,
    local_date AS aggregate_date,
    avg(temperature_celsius) AS avg_temperature,
    max(temperature_celsius) AS max_temperature,
    min(temperature_celsius) AS min_temperature,
    avg(humidity_percent) AS avg_humidity,
    max(wind_gust_mps) AS max_wind_gust,
    sum(rain_1h_mm) AS total_rainfall,
    count(*) AS measurement_count
FROM $clean_observations
GROUP BY ALL
