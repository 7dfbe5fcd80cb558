WITH incoming AS $lake
SELECT *, city_id NOT IN (SELECT city_id FROM cities) AS is_new FROM $known_cities
