-- The aggregates of `facts` per city and aggregate_date that fit their table. Means are taken in whole units
-- of the last place, where a tie is exact.
SELECT *
FROM (
    SELECT
        city_id,
        aggregate_date,
        (round(avg((temperature_celsius * 10)::INT)) / 10)::DECIMAL(4, 1) AS avg_temperature,
        max(temperature_celsius) AS max_temperature,
        min(temperature_celsius) AS min_temperature,
        (round(avg((feels_like_celsius * 10)::INT)) / 10)::DECIMAL(4, 1) AS avg_feels_like,
        max(feels_like_celsius) AS max_feels_like,
        min(feels_like_celsius) AS min_feels_like,
        TRY_CAST(round(avg(pressure_hpa::BIGINT * 100)) / 100 AS DECIMAL(8, 2)) AS avg_pressure,
        TRY_CAST(max(pressure_hpa) AS DECIMAL(8, 2)) AS max_pressure,
        TRY_CAST(min(pressure_hpa) AS DECIMAL(8, 2)) AS min_pressure,
        TRY_CAST(round(avg(humidity_percent::BIGINT * 100)) / 100 AS DECIMAL(5, 2)) AS avg_humidity,
        TRY_CAST(max(humidity_percent) AS DECIMAL(5, 2)) AS max_humidity,
        TRY_CAST(min(humidity_percent) AS DECIMAL(5, 2)) AS min_humidity,
        (round(avg((wind_speed_mps * 100)::INT)) / 100)::DECIMAL(5, 2) AS avg_wind_speed,
        max(wind_speed_mps) AS max_wind_speed,
        min(wind_speed_mps) AS min_wind_speed,
        max(wind_gust_mps) AS max_wind_gust,
        TRY_CAST(coalesce(sum(rain_1h_mm), 0) AS DECIMAL(8, 2)) AS total_rainfall,
        count(*)::INT AS measurement_count
    FROM facts
    GROUP BY city_id, aggregate_date
)
WHERE COLUMNS(* EXCLUDE (max_wind_gust)) IS NOT NULL
