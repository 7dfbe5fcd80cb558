WITH entries AS (
    SELECT aggregate_date, city_id, 'hottest' AS category, max_temperature AS measure, -max_temperature AS badness
    FROM weather_daily_aggregates
    UNION ALL
    SELECT aggregate_date, city_id, 'coldest', min_temperature, min_temperature FROM weather_daily_aggregates
    UNION ALL
    SELECT aggregate_date, city_id, 'gustiest', max_wind_gust, -max_wind_gust FROM weather_daily_aggregates
)
SELECT
    aggregate_date,
    category,
    (row_number() OVER (PARTITION BY aggregate_date, category ORDER BY badness, city_id))::INT AS place,
    city_id,
    city_name,
    measure::DECIMAL(5, 2) AS measure_value
FROM entries LEFT JOIN cities USING (city_id)
WHERE measure IS NOT NULL
QUALIFY place <= 10
