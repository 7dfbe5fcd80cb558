SELECT
    city_id,
    date_trunc('month', aggregate_date)::DATE AS month_start,
    count(*) AS day_count,
    sum(measurement_count)::BIGINT AS measurements,
    weighted_avg(avg_temperature::DOUBLE, measurement_count) AS avg_temperature,
    weighted_avg(avg_humidity::DOUBLE, measurement_count) AS avg_humidity,
    weighted_avg(avg_pressure::DOUBLE, measurement_count) AS avg_pressure,
    max(max_temperature) AS max_temperature,
    min(min_temperature) AS min_temperature,
    first(aggregate_date ORDER BY max_temperature DESC, aggregate_date) AS hottest_date,
    count(*) FILTER (total_rainfall > 0) AS rainy_days
FROM weather_daily_aggregates
WHERE measurement_count > 0
GROUP BY city_id, month_start
