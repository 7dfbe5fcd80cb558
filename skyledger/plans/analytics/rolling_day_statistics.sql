SELECT
    city_id,
    observed_at,
    count(*) OVER past AS readings,
    avg(temperature_celsius) OVER past AS avg_temperature,
    min(temperature_celsius) OVER past AS min_temperature,
    max(temperature_celsius) OVER past AS max_temperature,
    max(wind_gust_mps) OVER past AS max_wind_gust
FROM $readings
WINDOW past AS (PARTITION BY city_id ORDER BY micros RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
