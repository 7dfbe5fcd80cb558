SELECT
    city_id,
    local_date,
    count(*) FILTER (daylight) AS daylight_rows,
    count(*) FILTER (NOT daylight) AS night_rows,
    avg(temperature_celsius) FILTER (daylight) AS daylight_avg_temperature,
    avg(temperature_celsius) FILTER (NOT daylight) AS night_avg_temperature,
    avg(epoch(sunset_time) - epoch(sunrise_time)) / 3600 AS daylight_hours
FROM (SELECT *, observed_at >= sunrise_time AND observed_at < sunset_time AS daylight FROM $dated_rows)
WHERE observed_at IS NOT NULL AND sunrise_time < sunset_time
GROUP BY ALL
