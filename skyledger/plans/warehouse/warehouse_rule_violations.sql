WITH checked AS (
    SELECT
        row_id,
        city_id AS city,
        if(COLUMNS('city_id|observed_at|pressure_hpa|.*_percent') IS NULL, 'null', NULL) AS "\0",
        CASE WHEN COLUMNS('.*itude') IS NULL THEN 'null'
            WHEN abs(COLUMNS('.*itude')) >= 999.9999995 THEN 'overflow' END AS "\0",
        CASE WHEN COLUMNS('.*_celsius') IS NULL THEN 'null'
            WHEN abs(COLUMNS('.*_celsius')) >= 999.95 THEN 'overflow' END AS "\0",
        CASE WHEN wind_speed_mps IS NULL THEN 'null'
            WHEN abs(wind_speed_mps) >= 999.995 THEN 'overflow' END AS wind_speed_mps,
        if(abs(COLUMNS('wind_gust_mps|rain_1h_mm')) >= 999.995, 'overflow', NULL) AS "\0",
        CASE WHEN COLUMNS('city_name|weather_description') IS NULL THEN 'null'
            WHEN length(COLUMNS('city_name|weather_description')) > 100 THEN 'too_long' END AS "\0",
        CASE WHEN weather_condition IS NULL THEN 'null'
            WHEN length(weather_condition) > 50 THEN 'too_long' END AS weather_condition
    FROM $lake
)
SELECT row_id, column_name, violation, city AS city_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id, city)) INTO NAME column_name VALUE violation)
