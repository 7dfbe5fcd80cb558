SELECT
    city_id,
    aggregate_date,
    greatest(18 - avg_temperature, 0)::DECIMAL(5, 1) AS heating_degrees,
    greatest(avg_temperature - 18, 0)::DECIMAL(5, 1) AS cooling_degrees,
    (sum(heating_degrees) OVER this_year)::DECIMAL(15, 1) AS heating_to_date,
    (sum(cooling_degrees) OVER this_year)::DECIMAL(15, 1) AS cooling_to_date
FROM weather_daily_aggregates
WINDOW this_year AS (PARTITION BY city_id, year(aggregate_date) ORDER BY aggregate_date)
