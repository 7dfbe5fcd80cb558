-- The first fitting row of each observation in `incoming` whose city is in `known`.
SELECT * FROM $fitting_facts SEMI JOIN known USING (city_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id, observed_at)
