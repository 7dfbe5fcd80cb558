-- The rows of `incoming` that fit the city dimension, in its types.
SELECT *
FROM (
    SELECT
        row_id, observed_at, local_date, city_id, city_name,
        TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
        TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude
    FROM incoming
)
WHERE city_id IS NOT NULL AND length(city_name) <= 100 AND abs(latitude) < 1000 AND abs(longitude) < 1000
