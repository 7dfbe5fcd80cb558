WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, local_date, condition) AS frequency
    FROM (SELECT *, lower(trim(weather_condition, ' ')) AS condition FROM $dated_rows)
)
SELECT
    city_id,
    local_date,
    count(*) FILTER (condition = 'clear') AS clear_rows,
    count(*) FILTER (condition = 'clouds') AS clouds_rows,
    count(*) FILTER (condition = 'mist') AS mist_rows,
    count(*) FILTER (condition = 'drizzle') AS drizzle_rows,
    count(*) FILTER (condition = 'rain') AS rain_rows,
    count(*) FILTER (condition = 'thunderstorm') AS thunderstorm_rows,
    count(*) FILTER (condition = 'snow') AS snow_rows,
    count(*) FILTER (condition = 'unknown') AS unknown_rows,
    count(*) - clear_rows - clouds_rows - mist_rows - drizzle_rows - rain_rows - thunderstorm_rows - snow_rows
        - unknown_rows AS other_rows,
    first(condition ORDER BY frequency DESC, condition) FILTER (condition <> 'unknown') AS prevailing_condition
FROM reports
GROUP BY city_id, local_date
