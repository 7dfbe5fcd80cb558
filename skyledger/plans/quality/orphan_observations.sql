SELECT
    city_id,
    count(*) AS lake_rows,
    count(DISTINCT observed_at) AS observations,
    count(DISTINCT local_date) AS day_count,
    min(observed_at) AS first_observed_at,
    max(observed_at) AS last_observed_at
FROM lake_observations ANTI JOIN cities USING (city_id)
WHERE city_id IS NOT NULL
GROUP BY city_id
