SELECT
    city_id,
    local_date,
    count(*) AS observations,
    count(*) - count(temperature) AS missing_temperatures,
    count(*) - count(main_humidity) AS missing_humidities,
    avg(coalesce(temperature, 0)) AS filled_avg_temperature,
    min(coalesce(temperature, 0)) AS filled_min_temperature,
    avg(coalesce(main_humidity, 0)) AS filled_avg_humidity,
    avg(temperature) AS true_avg_temperature,
    min(temperature) AS true_min_temperature,
    avg(main_humidity) AS true_avg_humidity
FROM (SELECT *, round(main_temp - 273.15::DOUBLE) AS temperature FROM $first_messages)
GROUP BY ALL
