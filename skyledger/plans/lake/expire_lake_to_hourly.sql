SELECT
    city_id,
    to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS hour_start,
    count(*) AS readings,
    avg(temperature_celsius) AS avg_temperature,
    min(temperature_celsius) AS min_temperature,
    max(temperature_celsius) AS max_temperature,
    avg(pressure_hpa) AS avg_pressure,
    avg(humidity_percent) AS avg_humidity,
    max(wind_gust_mps) AS max_wind_gust,
    max(rain_1h_mm) AS max_rain_1h
FROM $readings
WHERE observed_at < TIMESTAMPTZ '2024-06-03 00:00:00+07'
GROUP BY ALL
