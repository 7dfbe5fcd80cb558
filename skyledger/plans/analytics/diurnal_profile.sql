SELECT
    city_id,
    hour(timezone('UTC', observed_at) + to_seconds(round(timezone_hours * 3600)))::INT AS own_hour,
    count(*) AS lake_rows,
    median(temperature_celsius) AS median_temperature,
    avg(humidity_percent) AS avg_humidity,
    count(*) FILTER (rain_1h_mm > 0) / count(*) AS rain_share
FROM $lake
WHERE city_id IS NOT NULL AND observed_at IS NOT NULL AND timezone_hours BETWEEN -18 AND 18
GROUP BY ALL
