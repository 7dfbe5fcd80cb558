SELECT
    city_id,
    min(aggregate_date) AS first_date,
    count(*) AS day_count,
    if(count(*) > 1, regr_slope(avg_temperature, day), NULL) AS slope_per_day,
    if(count(*) > 1, regr_intercept(avg_temperature, day), NULL) AS start_temperature,
    if(count(DISTINCT avg_temperature) > 1, corr(avg_temperature, day) ** 2, NULL) AS r_squared
FROM (SELECT *, aggregate_date - min(aggregate_date) OVER (PARTITION BY city_id) AS day FROM weather_daily_aggregates)
GROUP BY city_id
