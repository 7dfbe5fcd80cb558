WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY observed_at) - row_number() OVER (
        PARTITION BY city_id, temperature_celsius, pressure_hpa, humidity_percent, wind_speed_mps ORDER BY observed_at
    ) AS run
    FROM $readings
)
SELECT
    city_id,
    min(observed_at) AS run_start,
    max(observed_at) AS run_end,
    count(*) AS readings,
    temperature_celsius, pressure_hpa, humidity_percent, wind_speed_mps
FROM numbered
GROUP BY city_id, run, temperature_celsius, pressure_hpa, humidity_percent, wind_speed_mps
HAVING count(*) >= 4 AND max(micros) - min(micros) >= 3 * 3600e6
