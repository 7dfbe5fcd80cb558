-- The first fitting row of each city in `incoming` that is not stored.
SELECT * FROM $fitting_cities ANTI JOIN cities USING (city_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id)
