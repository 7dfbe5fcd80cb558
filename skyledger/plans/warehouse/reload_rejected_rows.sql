WITH incoming AS (SELECT * FROM $lake SEMI JOIN cities USING (city_id) WHERE observed_at IS NOT NULL),
fitting AS $fitting_facts,
usable_values AS (
    SELECT
        row_id, city_id, observed_at, pressure_hpa, humidity_percent, cloud_coverage_percent,
        if(abs(COLUMNS('.*_celsius')) < 999.95, COLUMNS('.*_celsius'), NULL)::VARCHAR::DECIMAL(4, 1) AS "\0",
        if(abs(COLUMNS('.*_(?:mps|mm)')) < 999.995, COLUMNS('.*_(?:mps|mm)'), NULL)::VARCHAR::DECIMAL(5, 2) AS "\0",
        left(weather_condition, 50) AS weather_condition,
        left(weather_description, 100) AS weather_description
    FROM incoming
    ANTI JOIN fitting USING (city_id, observed_at)
    ANTI JOIN weather_measurements USING (city_id, observed_at)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id, observed_at)
),
complete AS (FROM usable_values WHERE COLUMNS(* EXCLUDE (wind_gust_mps, rain_1h_mm)) IS NOT NULL),
completed AS (
    SELECT
        own.row_id,
        donor.row_id AS donor_row_id,
        coalesce(own.temperature_celsius, donor.temperature_celsius) AS temperature_celsius,
        coalesce(own.feels_like_celsius, donor.feels_like_celsius) AS feels_like_celsius,
        coalesce(own.temp_min_celsius, donor.temp_min_celsius) AS temp_min_celsius,
        coalesce(own.temp_max_celsius, donor.temp_max_celsius) AS temp_max_celsius,
        coalesce(own.pressure_hpa, donor.pressure_hpa) AS pressure_hpa,
        coalesce(own.wind_speed_mps, donor.wind_speed_mps) AS wind_speed_mps,
        own.wind_gust_mps,
        own.rain_1h_mm,
        coalesce(own.weather_condition, donor.weather_condition) AS weather_condition,
        coalesce(own.weather_description, donor.weather_description) AS weather_description
    FROM (FROM usable_values ANTI JOIN complete USING (row_id)) own JOIN fitting donor USING (city_id)
    WHERE abs(epoch_us(own.observed_at) - epoch_us(donor.observed_at)) <= 3 * 3600e6
    QUALIFY 1 = row_number() OVER (
        PARTITION BY own.row_id
        ORDER BY abs(epoch_us(own.observed_at) - epoch_us(donor.observed_at)), donor.observed_at, donor.row_id
    )
),
loaded AS (
    SELECT * EXCLUDE (city_id, observed_at, humidity_percent, cloud_coverage_percent) FROM complete
    UNION ALL BY NAME FROM completed
)
SELECT
    city_id, observed_at, row_id,
    if(loaded.row_id IS NULL, 'rejected', 'loaded') AS status,
    loaded.* EXCLUDE (row_id)
FROM usable_values LEFT JOIN loaded USING (row_id)
