WITH incoming AS (SELECT *, message_id AS row_id FROM $clean_observations),
known AS (SELECT city_id, arg_min(city_name, observed_at) AS city_name FROM $fitting_cities GROUP BY city_id),
facts AS (SELECT *, observed_on AS aggregate_date FROM $accepted_facts)
SELECT * FROM $fitting_aggregates JOIN known USING (city_id)
