-- Every valid message in the lake's columns, filled but not rounded.
SELECT
    message_id,
    city_id,
    nullif(city_name, '') AS city_name,
    coord_lat AS latitude,
    coord_lon AS longitude,
    observed_at,
    coalesce(weather_main, 'Unknown') AS weather_condition,
    weather_description,
    coalesce(main_temp - 273.15::DOUBLE, 0) AS temperature_celsius,
    main_feels_like - 273.15::DOUBLE AS feels_like_celsius,
    main_temp_min - 273.15::DOUBLE AS temp_min_celsius,
    main_temp_max - 273.15::DOUBLE AS temp_max_celsius,
    main_pressure AS pressure_hpa,
    coalesce(main_humidity, 0) AS humidity_percent,
    coalesce(wind_speed, 0) AS wind_speed_mps,
    wind_deg AS wind_direction_deg,
    coalesce(wind_gust, 0) AS wind_gust_mps,
    coalesce(rain_1h, 0) AS rain_1h_mm,
    coalesce(clouds_all, 0) AS cloud_coverage_percent,
    sys_country AS country_code,
    to_timestamp(sys_sunrise) AS sunrise_time,
    to_timestamp(sys_sunset) AS sunset_time,
    timezone_seconds / 3600 AS timezone_hours,
    local_date
FROM $valid_messages
