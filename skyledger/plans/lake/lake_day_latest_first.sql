SELECT
    * EXCLUDE (city_name, latitude, longitude, country_code, timezone_hours, local_date),
    row_number() OVER (ORDER BY observed_at DESC NULLS LAST, row_id) AS sort_position
FROM lake_observations
WHERE local_date = DATE '2024-06-09'
ORDER BY sort_position
