SELECT
    sys_country AS country_code,
    to_timestamp((floor(dt / 600) - steps_back) * 600) AS window_start,
    count(*) AS observations,
    avg(main_temp - 273.15::DOUBLE) AS avg_temperature,
    max(wind_speed) AS max_wind_speed
FROM (SELECT *, unnest(range(6)) AS steps_back FROM $first_messages)
WHERE sys_country IS NOT NULL
GROUP BY ALL
