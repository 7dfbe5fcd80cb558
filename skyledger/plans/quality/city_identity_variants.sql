SELECT
    city_id, city_name, latitude, longitude,
    count(*) AS lake_rows,
    min(observed_at) AS first_observed_at,
    max(observed_at) AS last_observed_at,
    count(*) OVER (PARTITION BY city_id) AS variants,
    variants > 1 AS key_conflict
FROM lake_observations
WHERE city_id IS NOT NULL
GROUP BY city_id, city_name, latitude, longitude
