-- The rows of `incoming` that fit the fact table, in its types.
SELECT
    row_id, local_date, city_id, observed_at,
    timezone('Asia/Ho_Chi_Minh', observed_at)::DATE AS observed_on,
    COLUMNS('.*_celsius')::VARCHAR::DECIMAL(4, 1) AS "\0",
    COLUMNS('.*_(?:mps|mm)')::VARCHAR::DECIMAL(5, 2) AS "\0",
    pressure_hpa, humidity_percent, wind_direction_deg, cloud_coverage_percent,
    weather_condition, weather_description, sunrise_time, sunset_time
FROM incoming
WHERE COLUMNS(['city_id', 'observed_at', 'pressure_hpa', 'humidity_percent', 'wind_speed_mps']) IS NOT NULL
    AND cloud_coverage_percent IS NOT NULL
    AND abs(COLUMNS('.*_celsius')) < 999.95
    AND coalesce(abs(COLUMNS('.*_(?:mps|mm)')), 0) < 999.995
    AND length(weather_condition) <= 50
    AND length(weather_description) <= 100
