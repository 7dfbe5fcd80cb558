SELECT
    city_id,
    local_date AS aggregate_date,
    avg(temperature_celsius) AS avg_temperature,
    max(temperature_celsius) AS max_temperature,
    min(temperature_celsius) AS min_temperature,
    avg(feels_like_celsius) AS avg_feels_like,
    max(feels_like_celsius) AS max_feels_like,
    min(feels_like_celsius) AS min_feels_like,
    avg(pressure_hpa) AS avg_pressure,
    max(pressure_hpa) AS max_pressure,
    min(pressure_hpa) AS min_pressure,
    avg(humidity_percent) AS avg_humidity,
    max(humidity_percent) AS max_humidity,
    min(humidity_percent) AS min_humidity,
    avg(wind_speed_mps) AS avg_wind_speed,
    max(wind_speed_mps) AS max_wind_speed,
    min(wind_speed_mps) AS min_wind_speed,
    max(wind_gust_mps) AS max_wind_gust,
    sum(rain_1h_mm) AS total_rainfall,
    count(*) AS measurement_count
FROM $dated_rows
GROUP BY ALL
