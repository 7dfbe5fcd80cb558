WITH parallels AS (
    SELECT *, (round(latitude * 4) + unnest(range(-3, 4))) / 4 AS grid_latitude FROM cities
),
points AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitude - grid_latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(grid_latitude)) * sin(radians(longitude - grid_longitude) / 2) ** 2
    ))) AS distance_km
    FROM (SELECT *, unnest(range(-720, 720)) / 4 AS grid_longitude FROM parallels WHERE abs(grid_latitude) < 90)
)
SELECT
    aggregate_date, grid_latitude, grid_longitude,
    count(*) AS city_count,
    weighted_avg(avg_temperature::DOUBLE, 1 / greatest(distance_km, 1) ** 2) AS temperature
FROM points JOIN weather_daily_aggregates USING (city_id)
WHERE distance_km <= 50
GROUP BY aggregate_date, grid_latitude, grid_longitude
