SELECT DISTINCT
    response_id,
    body.id AS city_id,
    nullif(body.name, '') AS city_name,
    round(body.coord.lat::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS latitude,
    round(body.coord.lon::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS longitude,
    to_timestamp(body.dt) AS observed_at,
    body.weather[1].main AS weather_condition,
    body.weather[1].description AS weather_description,
    round(body.main.temp - 273.15::DOUBLE) AS temperature_celsius,
    round(body.main.feels_like - 273.15::DOUBLE) AS feels_like_celsius,
    round(body.main.temp_min - 273.15::DOUBLE) AS temp_min_celsius,
    round(body.main.temp_max - 273.15::DOUBLE) AS temp_max_celsius,
    body.main.pressure AS pressure_hpa,
    body.main.humidity AS humidity_percent,
    body.wind.speed AS wind_speed_mps,
    body.wind.deg AS wind_direction_deg,
    body.wind.gust AS wind_gust_mps,
    body.rain."1h" AS rain_1h_mm,
    body.clouds."all" AS cloud_coverage_percent,
    body.sys.country AS country_code,
    to_timestamp(body.sys.sunrise) AS sunrise_time,
    to_timestamp(body.sys.sunset) AS sunset_time,
    body.timezone / 3600 AS timezone_hours,
    timezone('Asia/Ho_Chi_Minh', to_timestamp(body.dt))::DATE AS local_date
FROM api_responses
WHERE body IS NOT NULL
