-- The haversine distance from every city to every other, by brute force.
SELECT
    a.city_id,
    b.city_id AS other_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
    ))) AS distance_km
FROM cities a JOIN cities b ON a.city_id <> b.city_id
