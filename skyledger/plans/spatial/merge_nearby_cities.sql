WITH RECURSIVE links AS (FROM $city_distances WHERE distance_km <= 3),
reachable (member, city_id) AS (
    SELECT city_id, city_id FROM cities
    UNION
    SELECT member, other_id FROM reachable JOIN links USING (city_id)
)
SELECT
    member AS city_id,
    min(city_id) AS canonical_id,
    arg_min(city_name, city_id) AS canonical_name,
    count(*) AS group_size
FROM reachable JOIN cities USING (city_id)
GROUP BY member
