WITH incoming AS $lake,
known AS (FROM $fitting_cities QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id)),
facts AS (SELECT *, observed_on AS aggregate_date FROM $accepted_facts),
fresh AS $fitting_aggregates
SELECT
    city_id, city_name, latitude, longitude,
    (SELECT count(*) FROM facts WHERE city_id = known.city_id) AS fact_rows,
    (SELECT count(*) FROM fresh WHERE city_id = known.city_id) AS aggregate_rows,
    (SELECT min(observed_at) FROM facts WHERE city_id = known.city_id) AS first_observed_at,
    (SELECT max(observed_at) FROM facts WHERE city_id = known.city_id) AS last_observed_at,
    (SELECT sum(total_rainfall) FROM fresh WHERE city_id = known.city_id)::DECIMAL(18, 2) AS total_rainfall
FROM known
